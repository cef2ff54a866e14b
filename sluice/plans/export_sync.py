"""Publish only what is new or changed in the exports of users and items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.lookup import latest_per_key
from sluice.schemas import ITEM_FIELDS, USER_FIELDS
from sluice.sources import tables
from sluice.sources.csv_files import valid_rows
from sluice.sources.topics import to_messages

NEW, CHANGED = "new", "changed"


def changes(exported: DataFrame, current: DataFrame, fields: list[str], topic: str) -> DataFrame:
    """Messages for the records of ``exported`` that ``current`` lacks or holds differently.

    Both have one row per ``id``.  Text is compared exactly, but an empty text equals NULL,
    as a CSV file can't tell them apart.
    """
    held = current.select(F.col("id").alias("held_id"), F.struct(*fields).alias("held"))
    text = {f.name for f in exported.schema if f.dataType.simpleString() == "string"}

    def comparable(value: Column, name: str) -> Column:
        return F.coalesce(value, F.lit("")) if name in text else value

    differing = F.array_compact(F.array(*[
        F.when(~comparable(F.col(f), f).eqNullSafe(comparable(F.col(f"held.{f}"), f)), F.lit(f)) for f in sorted(fields)
    ]))
    is_new = F.col("held_id").isNull()
    return (
        to_messages(exported, topic, topic, "id").join(held, F.col("id") == F.col("held_id"), "left")
        .withColumn("changed_fields", F.when(is_new, F.array().cast("array<string>")).otherwise(differing))
        .where(is_new | (F.size("changed_fields") > 0))
        .select("topic", "id", F.when(is_new, NEW).otherwise(CHANGED).alias("change"), "changed_fields", "payload")
    )


def sync_lookup_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to publish so that the users and items topics agree with the exports.  Of several
    valid lines about one id the last counts; ids that the exports lack stay as they are."""
    lines = tables.file_lines(spark, base_dir)
    users = latest_per_key(valid_rows(lines, "users"), "id", ("file_name", "line_no"))
    items = latest_per_key(valid_rows(lines, "items"), "id", ("file_name", "line_no"))
    return changes(users, latest_per_key(tables.user_updates(spark, base_dir)), USER_FIELDS, "users").unionByName(
        changes(items, latest_per_key(tables.item_updates(spark, base_dir)), ITEM_FIELDS, "items")
    )
