"""How many views and carts lead to a purchase, per hour and category, kept right as events arrive late.

Views, carts and purchases come as separate streams.  Each micro-batch stores its events and
counts again the hours that these can change, from all stored events of those hours.  So the
counts depend on the events alone, not on when or in what order they arrive, and no event is
too late.  A batch costs what its hours hold, however long the job has run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.dedupe import drop_redeliveries
from sluice.operators.intervals import interval_join
from sluice.plans.events import CART, PURCHASE, VIEW
from sluice.streaming.versions import read_batches, write_version

#: Seconds within which a purchase counts for a view and for a cart.
VIEW_SECONDS, CART_SECONDS = 3600, 1800
EVENTS, HOURS = "events", "hours"
EVENT_COLUMNS = ["msg_id", "event_type", "event_time", "user_id", "product_id", "category_id"]
EVENTS_DDL = "msg_id long, event_type string, event_time timestamp, user_id long, product_id long, category_id long, day date"
COUNTS = ["views", "views_bought", "carts", "carts_bought"]
HOURS_DDL = f"window_start timestamp, category_id long, {', '.join(f'{c} long' for c in COUNTS)}, batch long"


def changed_hours(arrived: DataFrame) -> DataFrame:
    """The hours whose counts the ``arrived`` events can change: their own, and for a purchase
    also that of the earliest view it can follow."""
    own = F.date_trunc("hour", "event_time")
    earliest = F.date_trunc("hour", F.timestamp_seconds(F.unix_seconds("event_time") - VIEW_SECONDS))
    hours = F.when(F.col("event_type") == PURCHASE, F.array(own, earliest)).otherwise(F.array(own))
    return arrived.select(F.explode(hours).alias("window_start")).distinct()


def count_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    """The counts of ``hours``, given all ``events`` that matter to them."""
    events = drop_redeliveries(events)
    looks = events.where(F.col("event_type").isin(VIEW, CART)).withColumn("window_start", F.date_trunc("hour", "event_time"))
    looks = looks.join(hours, "window_start", "left_semi").drop("day")
    buys = events.where(F.col("event_type") == PURCHASE).select("user_id", "product_id", F.col("event_time").alias("bought_at"))
    pairs = interval_join(looks, buys, ["user_id", "product_id"], "event_time", "bought_at", 0, VIEW_SECONDS, how="left")
    limit = F.when(F.col("event_type") == VIEW, VIEW_SECONDS * 1_000_000).otherwise(CART_SECONDS * 1_000_000)
    in_time = F.unix_micros("bought_at") - F.unix_micros("event_time") <= limit
    each = pairs.groupBy("msg_id", "window_start", "category_id", "event_type").agg(F.coalesce(F.max(in_time), F.lit(False)).alias("bought"))
    is_view, is_cart = F.col("event_type") == VIEW, F.col("event_type") == CART
    wanted = dict(zip(COUNTS, (is_view, is_view & F.col("bought"), is_cart, is_cart & F.col("bought")), strict=True))
    return each.groupBy("window_start", "category_id").agg(*(F.count(F.when(which, 1)).alias(name) for name, which in wanted.items()))


def conversion_step(batch: DataFrame, out: str, step: int) -> None:
    """Store the events of a micro-batch and count again the hours that they change."""
    spark = batch.sparkSession
    known = batch.where(F.col("user_id").isNotNull() & F.col("event_type").isin(VIEW, CART, PURCHASE))
    known = known.select(*EVENT_COLUMNS, F.to_date("event_time").alias("day")).persist()
    write_version(known, f"{out}/{EVENTS}", step, partition_by=["day"])
    hours = changed_hours(known).persist()
    days = {day for (day,) in hours.select(F.to_date("window_start")).distinct().collect()}
    days |= {day + timedelta(days=1) for day in days}  # purchases after midnight
    if days:
        events = read_batches(spark, f"{out}/{EVENTS}", EVENTS_DDL).where(F.col("day").isin(*days))
        write_version(count_hours(events, hours).withColumn("batch", F.lit(step).cast("long")), f"{out}/{HOURS}", step)
    hours.unpersist()
    known.unpersist()


def start_conversion(views: DataFrame, carts: DataFrame, purchases: DataFrame, out: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Keep the hourly counts of three streams of shop events in tables under ``out``."""
    events = views.select(*EVENT_COLUMNS).union(carts.select(*EVENT_COLUMNS)).union(purchases.select(*EVENT_COLUMNS))
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, step: conversion_step(batch, out, step))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_conversion(spark: SparkSession, out: str) -> DataFrame:
    """The newest counts of each hour and category."""
    newest = F.max_by(F.struct(*COUNTS), "batch").alias("newest")
    return read_batches(spark, f"{out}/{HOURS}", HOURS_DDL).groupBy("window_start", "category_id").agg(newest) \
        .select("window_start", "category_id", "newest.*")
