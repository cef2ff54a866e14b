"""Erase deleted users from a topic that is kept forever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.wire import decode_frame
from sluice.sources import tables

#: Fields of a user message that name a person.
PERSONAL_FIELDS = ["firstName", "lastName", "emailAddress"]


def without_fields(payload, names: list[str]):
    """The JSON object ``payload`` with the fields ``names`` set to null, all others kept."""
    fields = F.try_variant_get(F.try_parse_json(payload), "$", "map<string, variant>")
    return F.to_json(F.transform_values(
        fields, lambda name, value: F.when(name.isin(names), F.parse_json(F.lit("null"))).otherwise(value)
    ))


def erase_users(messages: DataFrame) -> DataFrame:
    """Messages of the users topic without names and addresses of deleted users.

    A user is deleted when the last message about them that decodes says so; all their
    messages are then rewritten, older ones too.  Ids, times and unknown fields stay, so
    lookups find the same users as before.  A message that does not decode but has the key
    of a deleted user becomes empty.  All other payloads stay as stored.
    """
    decoded = decode_frame(messages.where(F.col("topic") == "users").select("msg_id", "msg_key", "publish_time", "payload"), "users")
    readable = F.col("reason").isNull()
    deleted = (
        decoded.where(readable).groupBy(F.col("id").cast("string").alias("person"))
        .agg(F.max_by(F.col("deleted_at").isNotNull(), F.struct("publish_time", "msg_id")).alias("erased"))
        .where("erased")
    )
    about = decoded.withColumn("person", F.when(readable, F.col("id").cast("string")).otherwise(F.col("msg_key")))
    erased = F.coalesce("erased", F.lit(False))
    return about.join(deleted, "person", "left").select(
        "msg_id", "msg_key", "publish_time", erased.alias("erased"),
        F.when(~erased, F.col("payload")).when(readable, without_fields(F.col("payload"), PERSONAL_FIELDS))
        .otherwise("").alias("payload"),
    )


def erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users topic rewritten by ``erase_users``."""
    return erase_users(tables.topic_messages(spark, base_dir))
