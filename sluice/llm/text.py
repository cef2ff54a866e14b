"""Column helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Everything in ASCII that is neither a digit nor a lower-case letter.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FIRST_ID = -(1 << 63)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The lower-cased words of ``text``: runs of digits, letters a-z and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_BREAKS, -1), "")


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` as ``(doc, id, copy, text)``, the input row first.

    ``id`` is the ``doc_id``, with the smallest 64-bit number for null, so that rows
    without an id count as one document that comes before all others.  ``copy`` tells
    apart rows that share an id but not a text.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"),
        F.xxhash64(text).alias("copy"),
        text.alias("text"),
    )


def with_text(doc: str, text: str) -> Column:
    """The input row in ``doc`` with the column ``text`` in place of its own text."""
    return F.col(doc).withField("text", F.col(text))
