"""Operational reports for running the enrichment at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators.lookup import asof_lookup
from sluice.operators.routing import ENRICHED, status
from sluice.sources import tables

HOT_KEYS_PER_DAY = 10


def _keyed(rows: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """``(day, dimension, key)`` for each non-NULL key; ``dimensions`` maps names to columns."""
    keys = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("key"))
        for name, column in dimensions.items()
    ])
    return rows.select(F.to_date("publish_time").alias("day"), F.inline(keys)).where(F.col("key").isNotNull())


def hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of arrival and per dimension (order user, order item, event user,
    event product, browser session), the ten keys with the most rows and their share
    of the day's keyed rows.  Order copies count, event copies do not, as in the jobs
    that read them.  Used to size salts and time buckets for hot keys."""
    orders = _keyed(tables.order_lines(spark, base_dir), {"order_user": "user_id", "order_item": "item_id"})
    # Copies of an event are equal in every column.
    columns = ["msg_id", "publish_time", "user_id", "product_id", "user_session"]
    events = _keyed(
        tables.shop_events(spark, base_dir).select(*columns).distinct(),
        {"event_user": "user_id", "event_product": "product_id", "session": "user_session"},
    )
    counts = orders.unionByName(events).groupBy("day", "dimension", "key").agg(F.count(F.lit(1)).alias("rows"))
    days = counts.groupBy("day", "dimension").agg(F.sum("rows").alias("day_rows"))
    w = Window.partitionBy("day", "dimension").orderBy(F.col("rows").desc(), F.col("key").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= HOT_KEYS_PER_DAY)
    return top.join(days, ["day", "dimension"]).select(
        "day", "dimension", F.col("rank").cast("int"), "key", "rows", (F.col("rows") / F.col("day_rows")).alias("share")
    )


def dimension_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each enriched order line, how long before the order its user and item
    versions arrived (whole milliseconds): how fresh the enrichment was."""
    orders = tables.order_lines(spark, base_dir)
    users = tables.user_updates(spark, base_dir)
    items = tables.item_updates(spark, base_dir)
    with_user = asof_lookup(orders, users, fact_key="user_id", dim_key="id",
                            fields=[*schemas.USER_FIELDS, "msg_id", "publish_time"], name="user")
    looked = asof_lookup(with_user, items, fact_key="item_id", dim_key="id",
                         fields=[*schemas.ITEM_FIELDS, "msg_id", "publish_time"], name="item")

    def age_ms(arrival: str):
        return F.floor((F.unix_micros("publish_time") - F.unix_micros(arrival)) / 1000).cast("long")

    return looked.where(status(F.col("user"), F.col("item")) == ENRICHED).select(
        "msg_id", "line_item_id",
        F.col("user.msg_id").alias("user_msg_id"),
        age_ms("user.publish_time").alias("user_age_ms"),
        F.col("item.msg_id").alias("item_msg_id"),
        age_ms("item.publish_time").alias("item_age_ms"),
    )
