"""Topic messages: decoding raw JSON payloads into the three changelog tables, and the
message form used to publish them.

A message is ``(topic, msg_id, msg_key, payload, publish_time)``.  Decoding keeps one
row per message whose payload decodes (redelivered copies included) and sends every
other message to a quarantine with a reason, so per topic the two add up to the
topic's message count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.wire import decode_frame, encode
from sluice.schemas import WIRE


def as_messages(raw: DataFrame) -> DataFrame:
    """Messages from a table or from a broker's connector, whose rows have ``topic``, ``key``,
    ``value``, ``offset`` and ``timestamp``."""
    if "payload" in raw.columns:
        return raw
    return raw.select(
        "topic", F.col("offset").alias("msg_id"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"), F.col("timestamp").alias("publish_time"),
    )


def _decoded(messages: DataFrame, topic: str) -> DataFrame:
    base = messages.where(F.col("topic") == topic).select(
        "topic", "msg_id", "msg_key", "payload", "publish_time"
    )
    return decode_frame(base, topic)


def read_topic(messages: DataFrame, topic: str, with_key: bool = False) -> DataFrame:
    """Typed rows of the messages of ``topic`` whose payload decodes."""
    meta = ["msg_id", "publish_time"] + (["msg_key"] if with_key else [])
    columns = [c for c, _, _ in WIRE[topic]]
    return _decoded(messages, topic).where(F.col("reason").isNull()).select(*meta, *columns)


def decode_once(messages: DataFrame, topic: str) -> DataFrame:
    """All messages of ``topic``, for a table from which both kinds are read: the typed columns, and
    ``reason`` and ``payload`` of those that do not decode."""
    return _decoded(messages, topic).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Every message whose payload does not decode for its topic, with the reason.
    Messages of an unknown topic are rejected too."""
    return rejects_of(messages, [_decoded(messages, t) for t in WIRE])


def rejects_of(messages: DataFrame, decoded: list[DataFrame]) -> DataFrame:
    """The rejects among the ``decoded`` messages of all known topics, and the ``messages`` of other topics."""
    known = list(WIRE)
    parts = [
        rows.where(F.col("reason").isNotNull()).select("topic", "msg_id", "publish_time", "payload", "reason")
        for rows in decoded
    ]
    unknown = messages.where(~F.col("topic").isin(*known) | F.col("topic").isNull()).select(
        "topic", "msg_id", "publish_time", "payload", F.lit("unknown topic").alias("reason")
    )
    out = unknown
    for p in parts:
        out = out.unionByName(p)
    return out


def to_messages(rows: DataFrame, record: str, topic: str, key: str | None) -> DataFrame:
    """Wire-form messages of table-form ``rows``: ``topic``, ``msg_key`` (``key`` as
    decimal text, or NULL) and the JSON ``payload``; other columns are kept."""
    msg_key = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return rows.withColumn("topic", F.lit(topic)).withColumn("msg_key", msg_key) \
        .withColumn("payload", encode(record))
