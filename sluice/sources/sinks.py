"""Sinks: durable outputs with one destination per routing status, and message
writers that report what they published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

PUBLISHING_ORDER = ("users", "items", "orders")


def write_by_status(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Write routed rows with one destination folder per ``status`` (``status=enriched``,
    ``status=missing_user``, ...) in a single job."""
    df.write.format(fmt).mode(mode).partitionBy("status").save(path)


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet",
                   mode: str = "append") -> dict[str, int]:
    """Write messages of the known topics partitioned by topic and return how many each
    topic received, counted by the write itself.  All users are written before any item,
    and these before the orders that refer to them.  Messages without a ``publish_time`` are
    stamped with the write's time."""
    if "publish_time" not in messages.columns:
        messages = messages.withColumn("publish_time", F.current_timestamp())
    counts = {}
    for topic in PUBLISHING_ORDER:
        obs = Observation(topic)
        counted = messages.where(F.col("topic") == topic).observe(obs, F.count(F.lit(1)).alias("n"))
        counted.write.format(fmt).mode("append" if counts else mode).partitionBy("topic").save(path)
        counts[topic] = int(obs.get["n"])
    return {topic: n for topic, n in counts.items() if n}


def publish_missing(messages: DataFrame, topic: str, key: str = "source_msg_id") -> int:
    """Append the ``messages`` whose ``key`` the ``topic`` lacks, and return how many these were.

    The topic is a Parquet folder.  What it holds decides, so a run after one that failed
    half-way adds the rest, and a run after one that succeeded adds nothing.  One run may
    write at a time.
    """
    spark = messages.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(topic)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        held = spark.read.schema(messages.schema).parquet(topic).select(key)
        messages = messages.join(held, key, "left_anti")
    added = Observation()
    messages.observe(added, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(topic)
    return int(added.get["n"])
