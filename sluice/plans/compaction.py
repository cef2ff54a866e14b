"""Shrink topics that are kept forever to the last message about each user and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.wire import decode_frame
from sluice.sources import tables
from sluice.sources.topics import decode_rejects

MESSAGE = ["topic", "msg_id", "msg_key", "publish_time", "payload"]
COMPACTED_TOPICS = ("users", "items")


def last_messages(messages: DataFrame, topic: str) -> DataFrame:
    """The last message about each id of ``topic``, as stored.

    The id is the one in the payload.  A message that does not decode says nothing about
    anyone, so it is left out and the one before it stays."""
    decoded = decode_frame(messages.where(F.col("topic") == topic).select(*MESSAGE), topic).where(F.col("reason").isNull())
    last = decoded.groupBy("id").agg(F.max_by(F.struct(*MESSAGE), F.struct("publish_time", "msg_id")).alias("last"))
    return last.select("last.*")


def compact_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages of the users and items topics that lookups of future orders need."""
    messages = tables.topic_messages(spark, base_dir)
    users, items = (last_messages(messages, topic) for topic in COMPACTED_TOPICS)
    return users.unionByName(items)


def compaction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages of both topics that do not decode, with the reason."""
    return decode_rejects(tables.topic_messages(spark, base_dir).where(F.col("topic").isin(*COMPACTED_TOPICS)))
