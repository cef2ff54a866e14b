"""Compacted topics, and the topic of enriched orders."""

import json

from pyspark.sql import functions as F

from sluice.operators.lookup import latest_per_key
from sluice.plans import compaction, enriched_topic, ingest, topics
from sluice.plans.enrichment import enrich_orders
from sluice.sources import tables
from sluice.sources.sinks import publish_missing
from tests.helpers import spark_rows


def test_compacted_topics_give_the_same_current_records(spark, sf_small):
    kept = compaction.compact_topics(spark, sf_small)
    for topic, read in (("users", topics.read_users_topic), ("items", topics.read_items_topic)):
        want = latest_per_key(read(spark, sf_small))
        assert spark_rows(topics.read_topic(kept, topic, with_key=True)) == spark_rows(want.select("msg_id", "publish_time", "msg_key", *want.columns[3:]))
        assert spark_rows(compaction.last_messages(kept, topic)) == spark_rows(kept.where(F.col("topic") == topic))


def test_undecodable_messages_displace_nothing(spark):
    # Made-up messages: the last one about item 7 is broken, and its key names another item.
    good = json.dumps({"id": 7, "createdAt": 1, "adjective": None, "category": "c", "modifier": None, "name": "n", "price": 1.5})
    rows = [("items", 1, "8", good, 1), ("items", 2, "7", good, 2), ("items", 2, "7", good, 2), ("items", 3, "7", good[:-1], 3)]
    messages = spark.createDataFrame(rows, "topic string, msg_id long, msg_key string, payload string, at long") \
        .withColumn("publish_time", F.timestamp_seconds("at"))
    assert [r.msg_id for r in compaction.last_messages(messages, "items").collect()] == [2]


def test_enriched_messages_hold_the_found_records(spark, sf_small):
    got = [json.loads(r.payload) for r in enriched_topic.publish_enriched_orders(spark, sf_small).collect()]
    published = {topic: {json.dumps(json.loads(r.payload), sort_keys=True) for r in ingest.publish_keyed(spark, sf_small).where(F.col("topic") == topic).collect()}
                 for topic in ("users", "items")}
    assert {tuple(message) for message in got} == {("invoiceId", "lineItemId", "user", "item", "createdAt", "paidAt")}
    assert all(json.dumps(m["user"], sort_keys=True) in published["users"] and json.dumps(m["item"], sort_keys=True) in published["items"] for m in got)
    millis = F.coalesce(F.unix_millis("paid_at"), F.lit(-1))
    want = enrich_orders(spark, sf_small).select("invoice_id", "line_item_id", "user.id", "item.id", F.unix_millis("created_at"), millis).distinct()
    assert {(m["invoiceId"], m["lineItemId"], m["user"]["id"], m["item"]["id"], m["createdAt"], m["paidAt"]) for m in got} == {tuple(r) for r in want.collect()}


def test_a_repeated_run_adds_only_what_is_missing(spark, sf_small, scratch_dir):
    topic = f"{scratch_dir}/topic"
    messages = tables.order_lines(spark, sf_small).select(F.col("msg_id").alias("source_msg_id"), F.lit("{}").alias("payload")).distinct()
    first = publish_missing(messages.where("source_msg_id % 2 = 0"), topic)  # as if the run had failed half-way
    rest = publish_missing(messages, topic)
    assert first > 0 and rest > 0 and first + rest == messages.count()
    assert publish_missing(messages, topic) == 0
    assert spark_rows(spark.read.parquet(topic)) == spark_rows(messages)
