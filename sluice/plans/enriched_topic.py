"""Publish the enriched orders as messages on a topic of their own, each of them once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.wire import to_payload, wire_object
from sluice.operators.dedupe import drop_redeliveries
from sluice.operators.routing import ENRICHED
from sluice.plans.enrichment import route
from sluice.session import scratch_path
from sluice.sources import tables
from sluice.sources.sinks import publish_missing


def enriched_messages(routed: DataFrame) -> DataFrame:
    """One message for each enriched order of ``routed``: ``source_msg_id`` and its JSON ``payload``.

    The user and the item are written as on their own topics, the times in epoch milliseconds."""
    order = wire_object("orders")
    payload = F.struct(
        *(order[field].alias(field) for field in ("invoiceId", "lineItemId")),
        wire_object("users", within="user").alias("user"), wire_object("items", within="item").alias("item"),
        *(order[field].alias(field) for field in ("createdAt", "paidAt")),
    )
    found = drop_redeliveries(routed.where(F.col("status") == ENRICHED))
    return found.select(F.col("msg_id").alias("source_msg_id"), to_payload(payload).alias("payload"))


def publish_to(spark: SparkSession, base_dir: str, topic: str) -> int:
    """Add the enriched orders that the folder ``topic`` lacks, and return how many these were."""
    lines, users, items = tables.order_lines(spark, base_dir), tables.user_updates(spark, base_dir), tables.item_updates(spark, base_dir)
    return publish_missing(enriched_messages(route(lines, users, items)), topic)


def publish_enriched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the enriched orders to a new topic, and return the messages it holds."""
    topic = scratch_path(spark, "enriched-orders")
    publish_to(spark, base_dir, topic)
    return spark.read.schema("source_msg_id long, payload string").parquet(topic)
