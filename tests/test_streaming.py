"""The lookup rules on a small hand-built scenario (all rows are made up for the
test), in batch and as a stream cut into four drops with a restart after each."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluice import schemas
from sluice.__main__ import main
from sluice.operators.routing import STATUSES
from sluice.plans.enrichment import route
from sluice.sources.topics import as_messages
from sluice.streaming.batch_counts import batch_counts
from sluice.streaming.enrichment import await_all, routed_stream, start_enrichment, start_routed
from sluice.streaming.lookup import HotKeys, frequent_keys

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def at(seq):
    return T0 + dt.timedelta(seconds=seq)


def user(seq, msg, uid, name, created, deleted=None, merged=None, parent=None):
    return (msg, at(seq), uid, name, "Vale", f"{name.lower()}@a.example", created, deleted, merged, parent)


def item(seq, msg, iid, price):
    return (msg, at(seq), iid, 1400000000000, "red", "widget", "", "red widget", price)


def order(seq, msg, line, uid, iid, late_days=0):
    created = at(seq) - dt.timedelta(days=late_days)
    return (msg, at(seq), 100, line, uid, iid, "red widget", "widget", 4.5, created, created)


USERS = [
    user(2, 1, 1, "Ari", 1500000000000),
    user(6, 2, 1, "Bo", 1400000000000),
    user(10, 3, 2, "Cy", 1500000000000, 1510000000000, 1510000000000, 1),
    user(13, 4, 3, "Di", 1500000000000),
]
ITEMS = [item(4, 1, 10, 5.0), item(7, 2, 10, 6.0)]
ORDERS = [
    order(1, 1, 1, 1, 10), order(3, 2, 2, 1, 10), order(5, 3, 3, 1, 10),
    order(8, 4, 4, 1, 10), order(9, 5, 4, 1, 10), order(11, 6, 5, 2, 10),
    order(12, 7, 6, 1, 10, late_days=1), order(13, 8, 7, 3, 10), order(14, 9, 8, 9, 10),
    order(15, 10, 9, 1, 99),
]
# line item -> (status, first name of the user found, catalogue price found)
EXPECTED = {
    1: ("missing_user", None, None), 2: ("missing_item", "Ari", None),
    3: ("enriched", "Ari", 5.0), 4: ("enriched", "Bo", 6.0), 5: ("enriched", "Cy", 6.0),
    6: ("enriched", "Bo", 6.0), 7: ("enriched", "Di", 6.0), 8: ("missing_user", None, None),
    9: ("missing_item", "Bo", None),
}
DROPS = [(1, 4), (5, 9), (10, 11), (12, 15)]


def frames(spark):
    return (
        spark.createDataFrame(ORDERS, schemas.ORDER_LINES),
        spark.createDataFrame(USERS, schemas.USER_UPDATES),
        spark.createDataFrame(ITEMS, schemas.ITEM_UPDATES),
    )


def summary(rows):
    out = {}
    for r in rows:
        first = r["user"]["first_name"] if r["user"] else None
        price = r["item"]["price"] if r["item"] and r["status"] == "enriched" else None
        out.setdefault(r["line_item_id"], set()).add((r["status"], first, price))
    return out


def expected_summary():
    return {k: {v} for k, v in EXPECTED.items()}


def test_golden_scenario_in_batch(spark):
    rows = route(*frames(spark)).collect()
    assert len(rows) == 10
    assert summary(rows) == expected_summary()


def test_stream_command_starts_at_a_position_and_refuses_other_groups(spark, scratch_dir):
    source, sink, ckpt = (os.path.join(scratch_dir, name) for name in ("in", "routed", "checkpoint"))
    for name, df in zip(("order_lines", "user_updates", "item_updates"), frames(spark), strict=True):
        df.write.parquet(os.path.join(source, name))
    main(["stream", "--input", source, "--output", sink, "--checkpoint", ckpt, "--orders-from", str(at(10)), "--available-now",
          "--batch-counts", os.path.join(scratch_dir, "counts")])
    got = summary(spark.read.parquet(sink).collect())
    assert got == {k: {EXPECTED[k]} for k in (5, 6, 7, 8, 9)}
    counts = batch_counts(spark, os.path.join(scratch_dir, "counts")).collect()
    written = Counter(r.status for r in spark.read.parquet(sink).collect())
    assert {s: sum(r[s] for r in counts) for s in STATUSES} == {s: written[s] for s in STATUSES}
    assert len({r.batch for r in counts}) == len(counts) and not any(r.dropped_late for r in counts)
    with pytest.raises(ValueError, match="can't go on"):
        start_enrichment(spark, source, sink, ckpt, hot=HotKeys(users=(1,)))


def test_stream_from_a_snapshot_goes_on_from_its_checkpoint(spark, scratch_dir):
    orders, users, items = frames(spark)
    path = {name: os.path.join(scratch_dir, name) for name in ("tables", "in", "first", "second", "snapshot", "state", "routed", "anew")}

    def add(lo, hi, folder):
        for name, df in zip(("order_lines", "user_updates", "item_updates"), frames(spark), strict=True):
            df.where(F.col("publish_time").between(F.lit(at(lo)), F.lit(at(hi)))).write.mode("append").parquet(os.path.join(folder, name))

    users.write.parquet(path["tables"] + "/user_updates.parquet")
    items.write.parquet(path["tables"] + "/item_updates.parquet")
    main(["snapshot", "--input", path["tables"], "--until", str(at(9)), "--output", path["snapshot"]])
    command = ["stream", "--input", path["in"], "--available-now"]
    start = [*command, "--output", path["routed"], "--checkpoint", path["first"], "--snapshot", path["snapshot"]]
    add(1, 11, path["in"])
    main(start)
    os.rename(path["snapshot"], path["snapshot"] + "-gone")
    add(12, 13, path["in"])
    main(start)
    assert summary(spark.read.parquet(path["routed"]).collect()) == {k: {EXPECTED[k]} for k in (5, 6, 7)}

    # Other hot keys: a new query starts from what the stopped one knew.
    main(["snapshot", "--input", path["routed"], "--checkpoint", path["first"], "--output", path["state"]])
    add(14, 15, path["in"])
    main([*command, "--output", path["anew"], "--checkpoint", path["second"], "--snapshot", path["state"], "--hot-users", "1", "--hot-items", "10", "99"])
    assert summary(spark.read.parquet(path["anew"]).collect()) == {k: {EXPECTED[k]} for k in (8, 9)}


def test_all_queries_stop_when_one_fails(spark, scratch_dir):
    orders, users, items = frames(spark)
    orders.write.parquet(os.path.join(scratch_dir, "in"))

    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    stream = spark.readStream.schema(orders.schema).parquet(os.path.join(scratch_dir, "in"))
    lasting = stream.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch_dir, "a")).start()
    failing = stream.writeStream.foreachBatch(fail).option("checkpointLocation", os.path.join(scratch_dir, "b")).start()
    with pytest.raises(StreamingQueryException):
        await_all([lasting, failing])
    assert not lasting.isActive


def test_messages_of_a_broker(spark):
    raw = spark.createDataFrame(
        [("users", b"5", b'{"id": 5}', 7, at(1)), ("orders", None, b"{}", 8, at(2))],
        "topic string, key binary, value binary, offset long, timestamp timestamp",
    )
    rows = [(r.topic, r.msg_id, r.msg_key, r.payload) for r in as_messages(raw).collect()]
    assert rows == [("users", 7, "5", '{"id": 5}'), ("orders", 8, None, "{}")]


def test_hot_and_missing_keys_are_spread_without_changing_results(spark):
    orders, users, items = frames(spark)
    keyless = orders.limit(1).withColumn("user_id", F.lit(None).cast("long")).withColumn("line_item_id", F.lit(99).cast("long"))
    hot = HotKeys(users=frequent_keys(orders, "user_id", 0.5), items=(10,), salts=3)
    assert hot.users == (1,)
    got = summary(routed_stream(orders.union(keyless), users, items, hot).collect())
    assert got == expected_summary() | {99: {("missing_user", None, None)}}
