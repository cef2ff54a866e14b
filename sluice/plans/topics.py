"""Topic jobs: decode the raw messages of each topic into typed changelog rows,
quarantine what does not decode, and summarise the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources import tables
from sluice.sources.topics import decode_rejects as rejects
from sluice.sources.topics import read_topic


def read_orders_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order rows of the orders topic's decodable messages."""
    return read_topic(tables.topic_messages(spark, base_dir), "orders")


def read_users_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user changelog rows of the users topic's decodable messages."""
    return read_topic(tables.topic_messages(spark, base_dir), "users", with_key=True)


def read_items_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed item changelog rows of the items topic's decodable messages."""
    return read_topic(tables.topic_messages(spark, base_dir), "items", with_key=True)


def decode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic message whose payload does not decode, with the reason."""
    return rejects(tables.topic_messages(spark, base_dir))


def topic_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: messages, distinct message ids, keyed messages, publish-time range."""
    m = tables.topic_messages(spark, base_dir)
    return m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("msg_id").alias("distinct_messages"),
        F.count("msg_key").alias("keyed"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )
