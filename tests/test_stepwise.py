"""The enrichment in steps, on the scenario of the stream tests and on the sample topics."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import lookup
from sluice.operators.lookup import latest_per_key
from sluice.plans.enrichment import route
from sluice.sources.tables import topic_messages
from sluice.sources.topics import decode_rejects, read_topic
from sluice.streaming import current_table, deadlines, stepwise, waiting
from sluice.streaming.versions import write_once

from .helpers import spark_rows
from .test_streaming import DROPS, EXPECTED, at, frames, summary


def test_each_batch_is_a_step(spark, scratch_dir):
    names, out = ("orders", "users", "items"), os.path.join(scratch_dir, "out")
    for lo, hi in DROPS:
        for name, df in zip(names, frames(spark), strict=True):
            df.where(F.col("publish_time").between(F.lit(at(lo)), F.lit(at(hi)))).write.mode("append").parquet(f"{scratch_dir}/{name}")
        streams = [spark.readStream.schema(df.schema).parquet(f"{scratch_dir}/{name}") for name, df in zip(names, frames(spark))]
        stepwise.start_steps(*streams, out, f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    rows = stepwise.enriched_orders(spark, out).collect()
    assert len(rows) == 10
    assert summary(rows) == {k: {(status, name if status == "enriched" else None, price)} for k, (status, name, price) in EXPECTED.items()}


def test_replay_goes_on_with_the_first_unfinished_day(spark, sf_small, scratch_dir):
    messages = topic_messages(spark, sf_small).where("publish_time < timestamp'2024-05-06'")
    first = messages.where("publish_time < timestamp'2024-05-04'")
    stepwise.replay_days(first, scratch_dir)
    report = stepwise.replay_days(messages, scratch_dir)
    assert report.count() == report.select("day").distinct().count() == messages.select(F.to_date("publish_time")).distinct().count()
    routed = route(*(read_topic(messages, topic) for topic in ("orders", "users", "items")))
    columns = ["msg_id", "line_item_id", "status", "missing_key"]
    assert spark_rows(stepwise.enriched_orders(spark, scratch_dir).select(columns)) == spark_rows(routed.select(columns))
    assert report.agg(F.sum("undecodable")).first()[0] == decode_rejects(messages).count()


def test_current_table_merges_few_tables(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(current_table, "FANOUT", 2)
    changes = spark.range(60).selectExpr("id % 7 AS id", "timestamp_seconds(id) AS publish_time", "id AS msg_id", "id DIV 5 AS batch")
    assert current_table.read_current(spark, scratch_dir) is None
    for batch in range(11):
        part = changes.where(F.col("batch") == batch)
        current_table.add_changes(part, scratch_dir, batch)
        current_table.add_changes(part, scratch_dir, batch)  # as after a failure
    assert len(current_table.covering(spark, scratch_dir, 0, 11)) == 3  # of 8, 2 and 1 batches
    for before in (5, 11):
        want = latest_per_key(changes.where(F.col("batch") < before))
        assert spark_rows(current_table.read_current(spark, scratch_dir, before)) == spark_rows(want)
    with pytest.raises(FileNotFoundError):
        current_table.read_current(spark, scratch_dir, 12)


def test_orders_wait_until_their_deadline(spark, scratch_dir):
    for step, (lo, hi) in enumerate(DROPS):
        batch = (df.where(F.col("publish_time").between(F.lit(at(lo)), F.lit(at(hi)))) for df in frames(spark))
        deadlines.wait_step(*batch, scratch_dir, step, wait="2 seconds")
    decided = {r.line_item_id: (r.status, r.decided_at) for r in deadlines.decided_orders(spark, scratch_dir).collect()}
    assert decided.pop(1) == ("missing_item", at(3))  # its user came in time, its item a second late
    assert decided.pop(2) == ("enriched", at(4))
    assert {line: status for line, (status, _) in decided.items()} == dict.fromkeys(range(3, 8), "enriched")
    assert {r.line_item_id for r in deadlines.still_waiting(spark, scratch_dir).collect()} == {8, 9}


def test_orders_wait_without_a_deadline(spark, scratch_dir):
    names, out = ("orders", "users", "items"), os.path.join(scratch_dir, "out")
    for lo, hi in DROPS:
        for name, df in zip(names, frames(spark), strict=True):
            df.where(F.col("publish_time").between(F.lit(at(lo)), F.lit(at(hi)))).write.mode("append").parquet(f"{scratch_dir}/{name}")
        streams = [spark.readStream.schema(df.schema).parquet(f"{scratch_dir}/{name}") for name, df in zip(names, frames(spark), strict=True)]
        waiting.start_waiting(*streams, out, f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    ready = {r.line_item_id: (r.user_msg_id, r.item_msg_id, r.ready_at) for r in waiting.complete_orders(spark, out).collect()}
    assert ready.keys() == set(range(1, 8)) and ready[1] == (1, 1, at(4))
    held = {r.line_item_id: (r.status, r.user_msg_id, r.item_msg_id) for r in waiting.waiting_orders(spark, out).collect()}
    assert held == {8: ("waiting", None, 2), 9: ("waiting", 2, None)}


def test_steps_do_not_collect_the_records(spark, scratch_dir, monkeypatch):
    def collected(*_, **__):
        raise AssertionError("the records pass through the driver")

    monkeypatch.setattr(lookup, "_broadcast_lookup", collected)
    found = stepwise.enrich_step(*frames(spark), scratch_dir, 0)
    assert found == {"enriched": 6, "missing_user": 2, "missing_item": 2}


def test_a_batch_that_runs_again_is_there_once(spark, scratch_dir):
    assert write_once(spark.range(3), scratch_dir, 0) and not write_once(spark.range(3), scratch_dir, 0)
    assert spark.read.parquet(scratch_dir).count() == 3


def test_versions_are_shuffled_and_not_sent_to_all_tasks(spark):
    orders = spark.range(50).selectExpr("id AS msg_id", "id % 5 AS user_id", "timestamp_seconds(id) AS publish_time")
    users = spark.range(5).selectExpr("id", "id AS msg_id", "timestamp_seconds(id) AS publish_time")
    looked = lookup.asof_lookup(orders, users, fact_key="user_id", dim_key="id", fields=["msg_id"], name="user", strategy="blocks")
    assert {row.user.msg_id == row.user_id for row in looked.collect()} == {True}
    plan = looked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" in plan  # few enough rows to be broadcast


def test_a_batch_is_stored_before_its_jobs_start(spark, scratch_dir):
    names, stored = ("orders", "users", "items"), []
    for name, df in zip(names, frames(spark), strict=True):
        df.write.parquet(f"{scratch_dir}/{name}")
    streams = [spark.readStream.schema(df.schema).parquet(f"{scratch_dir}/{name}") for name, df in zip(names, frames(spark))]

    def work(orders, *_):
        stored.extend(info.numCachedPartitions() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    stepwise.start_steps(*streams, scratch_dir, f"{scratch_dir}/checkpoint", available_now=True, work=work).awaitTermination()
    assert sum(stored) > 0
