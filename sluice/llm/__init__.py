"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and keyword parameters.  Unless its docstring says
otherwise the result has the input row, untouched, in a struct column ``doc`` and the
operator's own columns beside it, so extra input columns can have any name.
``queries`` applies every operator to a folder of tables.
"""
