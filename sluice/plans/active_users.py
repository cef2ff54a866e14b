"""Active users over any span of days, from stored summaries instead of the events.

A summary is a HyperLogLog sketch of the users of a quarter of an hour.  Sketches merge
without counting anyone twice, so those of a month answer as well as its events would, and
each event is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import scratch_path
from sluice.sources import tables

#: Logarithm of a sketch's registers: an estimate is off by some 1.6%.
PRECISION = 12
SPANS = (1, 7, 28)


def user_sketches(events: DataFrame) -> DataFrame:
    """``(start, event_type, users)``: a sketch for each quarter of an hour and event type.

    Copies of an event change nothing, and events without a user leave their sketch empty.
    """
    quarter = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 900) * 900)
    return events.groupBy(quarter.alias("start"), "event_type").agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))


def active_users(sketches: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """``(day, days, event_type, users)``: estimated users in the last ``days`` days up to each ``day`` (UTC).

    Every day from the first summary to the last has a row if its span holds an event.
    """
    daily = sketches.groupBy(F.to_date("start").alias("day"), "event_type").agg(F.hll_union_agg("users").alias("users"))
    last = daily.agg(F.max("day").alias("last"))  # one row
    until = F.least(F.date_add("day", F.col("days") - 1), F.col("last"))
    return (
        daily.crossJoin(F.broadcast(last)).withColumn("days", F.explode(F.array(*map(F.lit, spans))))
        .select(F.explode(F.sequence("day", until)).alias("day"), "days", "event_type", "users")
        .groupBy("day", "days", "event_type").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))
    )


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users active in the last day, week and four weeks, by event type."""
    path = scratch_path(spark, "user-sketches")
    user_sketches(tables.shop_events(spark, base_dir)).write.parquet(path)
    return active_users(spark.read.parquet(path))
