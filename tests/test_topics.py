"""Topic decoding against an independent decoder written with the json module."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.evaluation import with_evaluated
from sluice.plans import ingest as I
from sluice.plans import topics as T
from sluice.schemas import MINUS_ONE_IS_NULL, WIRE
from sluice.sources.topics import decode_rejects
from tests.helpers import duck, norm


def decode(topic, payload):
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for _, field, kind in WIRE[topic]:
        if field not in obj:
            return None
        v = obj[field]
        if kind in ("long", "time"):
            if isinstance(v, bool) or not isinstance(v, int):
                return None
            if field in MINUS_ONE_IS_NULL and v == -1:
                v = None
            if kind == "time" and v is not None:
                v = dt.datetime.fromtimestamp(v / 1000, dt.timezone.utc)
        elif kind == "double":
            if v is None and topic != "items":
                return None
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                return None
            v = None if v is None else float(v)
        else:
            if v is not None and not isinstance(v, str):
                return None
        out.append(v)
    return out


@pytest.fixture(scope="module")
def messages(sf_mid):
    return duck(sf_mid).execute("SELECT topic, msg_id, msg_key, payload, publish_time FROM topic_messages").fetchall()


@pytest.mark.parametrize("topic", ["orders", "users", "items"])
def test_decoded_rows_match(spark, sf_mid, messages, topic):
    job = {"orders": T.read_orders_topic, "users": T.read_users_topic, "items": T.read_items_topic}[topic]
    want = Counter()
    for t, msg_id, key, payload, publish in messages:
        if t != topic:
            continue
        rec = decode(t, payload)
        if rec is not None:
            meta = [msg_id, publish] + ([key] if topic != "orders" else [])
            want[norm(tuple(meta + rec))] += 1
    got = Counter(norm(tuple(r)) for r in job(spark, sf_mid).collect())
    assert got == want


def test_rejects_complete_each_topic(spark, sf_mid, messages):
    want = Counter((t, m, p) for t, m, _, p, _ in messages if decode(t, p) is None)
    rows = T.decode_rejects(spark, sf_mid).collect()
    assert all(r["reason"] for r in rows)
    assert Counter((r["topic"], r["msg_id"], r["payload"]) for r in rows) == want


def test_a_payload_is_one_json_object_and_nothing_else(spark):
    """The payloads are made up for the test."""
    from sluice.sources.topics import decode_rejects, read_topic

    item = ('{"id": 1, "createdAt": 2, "adjective": null, "category": "a,]", "modifier": "", '
            '"name": "n", "price": null}')
    order = ('{"invoiceId":1,"lineItemId":2,"userId":3,"itemId":4,"itemName":"n","itemCategory":"c",'
             '"price":%s,"createdAt":5,"paidAt":-1}')
    rows = [("items", 1, item), ("items", 2, f"\n {item}\t "), ("items", 3, item + " x"), ("items", 4, item + item),
            ("items", 5, item + ",true"), ("items", 6, item + ",true]"), ("items", 7, f"[{item}]"), ("items", 8, item + ","),
            ("orders", 9, order % "1.5"), ("orders", 10, order % "null")]
    messages = spark.createDataFrame(
        [(t, i, None, p, dt.datetime(2024, 5, 1)) for t, i, p in rows],
        "topic string, msg_id long, msg_key string, payload string, publish_time timestamp",
    )
    assert {r["msg_id"] for r in read_topic(messages, "items").collect()} == {1, 2}
    assert {r["msg_id"] for r in read_topic(messages, "orders").collect()} == {9}
    assert {r["msg_id"] for r in decode_rejects(messages).collect()} == {3, 4, 5, 6, 7, 8, 10}


def test_topic_stats(spark, sf_mid):
    con = duck(sf_mid)
    want = Counter(norm(r) for r in con.execute(
        "SELECT topic, count(*), count(DISTINCT msg_id), count(msg_key), min(publish_time), "
        "max(publish_time) FROM topic_messages GROUP BY topic").fetchall())
    assert Counter(norm(tuple(r)) for r in T.topic_stats(spark, sf_mid).collect()) == want


def test_published_changelog_round_trips(spark, sf_mid):
    """Decoding what publish_keyed writes gives back every row's fields."""
    from pyspark.sql import functions as F

    from sluice.sources.topics import read_topic

    msgs = I.publish_keyed(spark, sf_mid).withColumnRenamed("source_msg_id", "msg_id") \
        .withColumn("publish_time", F.current_timestamp())
    for topic, table, cols in (
        ("users", "user_updates", ["id", "first_name", "last_name", "email_address", "created_at",
                                   "deleted_at", "merged_at", "parent_user_id"]),
        ("items", "item_updates", ["id", "created_at", "adjective", "category", "modifier", "name",
                                   "price"]),
    ):
        back = read_topic(msgs, topic, with_key=True).select("msg_id", *cols)
        src = spark.read.parquet(f"{sf_mid}/{table}.parquet").select("msg_id", *cols)
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_published_orders_numbered_by_arrival(spark, sf_mid):
    rows = I.publish_orders(spark, sf_mid).collect()
    src = {r["msg_id"]: r for r in spark.read.parquet(f"{sf_mid}/order_lines.parquet").collect()}
    rows.sort(key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(src[r["source_msg_id"]]["publish_time"], r["source_msg_id"]) for r in rows]
    assert keys == sorted(keys)
    for r in rows[:500]:
        body = json.loads(r["payload"])
        o = src[r["source_msg_id"]]
        assert body["userId"] == (-1 if o["user_id"] is None else o["user_id"])
        assert body["itemName"] == o["item_name"]


def test_rejects_are_told_without_computing_values(spark):
    # Made up: a message that lacks most fields and has a time too large for a timestamp.
    payload = '{"invoiceId": 1, "createdAt": 9223372036854775807}'
    messages = spark.createDataFrame([("orders", 1, None, payload, dt.datetime(2024, 5, 1))], schemas.TOPIC_MESSAGES)
    assert [r.reason for r in decode_rejects(messages).collect()] == ["missing field lineItemId"]


def test_shared_parts_of_evaluated_columns_run_once(spark, capsys):
    parsed = F.try_parse_json("payload")
    texts = spark.range(1).select(F.col("id").cast("string").alias("payload"))
    both = with_evaluated(texts, {"a": F.try_variant_get(parsed, "$", "bigint"), "b": F.schema_of_variant(parsed)})
    assert [tuple(r) for r in both.collect()] == [("0", 0, "BIGINT")]
    both.explain()
    generators = [line for line in capsys.readouterr().out.splitlines() if "Generate " in line]
    assert len(generators) == 1 and "parseJson" not in generators[0]
