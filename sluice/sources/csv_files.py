"""Typed rows from the shop's CSV exports, held as one row per physical line.

Every line of a ``<kind>-*.csv`` file except its header (line 1) and empty lines is
either valid, giving one typed row, or rejected with a reason.  A bad line never
stops the load; it lands in the quarantine instead.

Parsing runs in stages (split, field texts, values, reasons) so each regular
expression runs once per field and the reasons reuse the parsed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.evaluation import with_evaluated
from sluice.functions.parsing import (
    decimal_field, id_field, long_field, raw_fields, strip_line_end, text_field, time_field, unquote,
)

# Positional fields of each export; None marks an ignored field.
ORDER_LAYOUT = [
    id_field("invoice_id"), id_field("line_item_id"), id_field("user_id"), id_field("item_id"),
    text_field("item_name"), text_field("item_category"), decimal_field("price"),
    time_field("created_at"), time_field("paid_at"),
]
USER_LAYOUT = [
    id_field("id"), text_field("first_name"), text_field("last_name"),
    text_field("email_address"), long_field("created_at"),
    long_field("deleted_at", optional=True),
    long_field("merged_at", optional=True, blank_is_empty=True),
    id_field("parent_user_id", optional=True),
]
ITEM_LAYOUT = [
    id_field("id"), None, long_field("created_at"), text_field("adjective"),
    text_field("category"), text_field("modifier"), text_field("name"), decimal_field("price"),
]
LAYOUTS = {"orders": ORDER_LAYOUT, "users": USER_LAYOUT, "items": ITEM_LAYOUT}


def layouts_with_names_at(first_name: int, last_name: int, email: int) -> dict[str, list]:
    """The layouts for exports that hold users' names and addresses at other positions
    (from 0); the other fields of a user keep their order around them."""
    placed = {first_name: USER_LAYOUT[1], last_name: USER_LAYOUT[2], email: USER_LAYOUT[3]}
    if len(placed) < 3 or not all(0 <= position < len(USER_LAYOUT) for position in placed):
        raise ValueError("names and email need three different positions within a line")
    others = iter([USER_LAYOUT[0], *USER_LAYOUT[4:]])
    users = [placed[i] if i in placed else next(others) for i in range(len(USER_LAYOUT))]
    return LAYOUTS | {"users": users}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the ``*.csv`` files in ``folder`` as ``(file_name, line_no, line)``.

    Large files are read in blocks by many tasks; a line's number is its place in its block
    plus the lines in the file's earlier blocks.  A carriage return stays with its line.
    """
    return numbered_lines(with_file(spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/*.csv")))


def with_file(text: DataFrame) -> DataFrame:
    """Text lines with the file and the block of it that they come from."""
    return text.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def numbered_lines(text: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` for lines from ``with_file``, which must still be in reading order."""
    text = text.withColumn("place", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = text.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("place"))
    return text.withColumn("nth", within).join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("nth")).alias("line_no"), "line"
    )


def data_lines(file_lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the ``<kind>-*.csv`` files that carry data: not the header, not empty.
    Adds ``text``, the line without a trailing carriage return."""
    return (
        file_lines.where(F.col("file_name").like(f"{kind}-%.csv") & (F.col("line_no") != 1))
        .withColumn("text", strip_line_end(F.col("line")))
        .where(F.col("text") != "")
    )


def parse_export(file_lines: DataFrame, kind: str, layouts: dict[str, list] = LAYOUTS) -> DataFrame:
    """All data lines of one export with typed fields and ``reason`` (NULL if valid)."""
    layout = layouts[kind]
    n = len(layout)
    fields = [(pos, f) for pos, f in enumerate(layout) if f is not None]
    lines = data_lines(file_lines, kind).select("file_name", "line_no", "line", "text")
    split = with_evaluated(lines, {"__raw": raw_fields(F.col("text"))})
    texts = split.select(
        "file_name", "line_no", "line", "__raw",
        *[unquote(F.get(F.col("__raw"), pos)).alias(f"__t_{f.name}") for pos, f in fields],
    )
    values = with_evaluated(texts, {f.name: f.value(F.col(f"__t_{f.name}")) for _, f in fields})
    raw = F.col("__raw")
    reason = (
        F.when(raw.isNull(), F.lit("malformed quoting"))
        .when(F.size(raw) != n, F.concat(F.lit(f"expected {n} fields, found "), F.size(raw).cast("string")))
        .otherwise(F.coalesce(*[f.error(F.col(f"__t_{f.name}"), F.col(f.name)) for _, f in fields]))
    )
    return values.select("file_name", "line_no", "line", *[f.name for _, f in fields],
                         reason.alias("reason"))


def valid_rows(file_lines: DataFrame, kind: str, layouts: dict[str, list] = LAYOUTS) -> DataFrame:
    """Typed rows of the valid lines of one export, with file_name and line_no."""
    columns = [f.name for f in LAYOUTS[kind] if f is not None]
    return parse_export(file_lines, kind, layouts).where(F.col("reason").isNull()) \
        .select("file_name", "line_no", *columns)


def rejected_lines(file_lines: DataFrame, layouts: dict[str, list] = LAYOUTS) -> DataFrame:
    """Invalid data lines of all three exports, as stored, with the reason."""
    parts = [
        parse_export(file_lines, kind, layouts).where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
        for kind in LAYOUTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
