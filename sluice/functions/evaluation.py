"""Evaluate expensive expressions once per row.

The optimizer inlines a column's defining expression into every later expression
that uses it, and substitutes it into filters pushed below it.  For cheap columns
that is right; for a regular-expression split or a JSON parse it repeats the work and
can push generated code past the JVM's method size limit.  Columns produced by a
generator are not substituted, so a stage that passes through ``inline(array(...))``
runs exactly once per row.  The struct is built before the generator, not in it: only in a
projection does Spark share what several of the expressions have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_PACKED = "__evaluated"


def with_evaluated(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", packed.alias(_PACKED)).select("*", F.inline(F.array(_PACKED))).drop(_PACKED)
