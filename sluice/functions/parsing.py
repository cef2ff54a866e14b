"""Strict parsing of CSV text into typed columns, as JVM-side column expressions.

A parser maps a field's text to its value, NULL when the text is invalid.  Whether a
NULL value is legitimate (an empty optional field) is decided separately from the
text, so callers can compute values once and derive rejection reasons from them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a double-quoted string (with "" for a quote) or unquoted text
# without commas or quotes.  Possessive quantifiers keep the matcher from stacking a
# frame per character or field, so a line may have any length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
# A whole line made of such fields.
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Fields in order; the look-behind lets a leading empty field match.
FIELD_PATTERN = rf"(?<=^|,)({_FIELD})"

ID_PATTERN = r"^\s*([+-]?\d+)(?:\.0+)?\s*\z"
PLAIN_INT_PATTERN = r"^-?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"
TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:[0-5]\d(?:\.\d{1,9})?\z"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The fields of a CSV line as written (quotes kept), or NULL when its quoting is
    malformed."""
    return F.when(line.rlike(LINE_PATTERN), F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1))


def unquote(field: Column) -> Column:
    """A field's text: a quoted field loses its quotes and "" becomes "."""
    return F.when(
        field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def parse_id(text: Column) -> Column:
    """An integer id with optional surrounding spaces and an all-zero fraction
    ('42.0' is 42, '42.5' is invalid), exact to 64 bits."""
    return F.when(text.rlike(ID_PATTERN), F.regexp_extract(text, ID_PATTERN, 1).try_cast("long"))


def parse_plain_long(text: Column) -> Column:
    """A plain integer: digits with an optional minus sign, no spaces."""
    return F.when(text.rlike(PLAIN_INT_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """A decimal number such as 4.5 or -0.25, read as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """``yyyy-[m]m-[d]d hh:mm:ss[.f]`` read as UTC and truncated to milliseconds."""
    parts = F.split(text, r"[- :.]")
    millis = F.rpad(F.substring(F.coalesce(F.get(parts, 6), F.lit("")), 1, 3), 3, "0")
    seconds = F.concat(F.get(parts, 5), F.lit("."), millis).try_cast("decimal(8,6)")
    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_make_timestamp(
            F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int"), F.get(parts, 2).cast("int"),
            F.get(parts, 3).cast("int"), F.get(parts, 4).cast("int"), seconds, F.lit("UTC"),
        ),
    )


def parse_text(text: Column) -> Column:
    """Text as written; an empty field is ''."""
    return text


@dataclass(frozen=True)
class Field:
    """A positional CSV field: its column name, parser, problem label, and whether an
    empty (or, with ``blank_is_empty``, all-space) text stands for NULL."""

    name: str
    parse: Callable[[Column], Column]
    problem: str
    optional: bool = False
    blank_is_empty: bool = False

    def is_empty(self, text: Column) -> Column:
        return (F.trim(text) == "") if self.blank_is_empty else (text == "")

    def value(self, text: Column) -> Column:
        v = self.parse(text)
        return F.when(~self.is_empty(text), v) if self.optional else v

    def error(self, text: Column, value: Column) -> Column:
        """The reason this field is invalid, given its parsed ``value``; else NULL."""
        bad = value.isNull()
        if self.optional:
            bad = bad & ~self.is_empty(text)
        return F.when(bad, F.lit(f"{self.problem} in {self.name}"))


def id_field(name: str, optional: bool = False) -> Field:
    return Field(name, parse_id, "bad id", optional)


def long_field(name: str, optional: bool = False, blank_is_empty: bool = False) -> Field:
    return Field(name, parse_plain_long, "bad integer", optional, blank_is_empty)


def decimal_field(name: str) -> Field:
    return Field(name, parse_decimal, "bad number")


def time_field(name: str) -> Field:
    return Field(name, parse_time, "bad time")


def text_field(name: str) -> Field:
    return Field(name, parse_text, "bad text")
