"""Invoices, customer profiles, erasure of deleted users and the sync of exports."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.plans import customers, erasure, export_sync, invoices, recommendations
from sluice.plans.dimensions import dedupe_order_lines, merge_chain_roots
from sluice.plans.events import distinct_events
from sluice.schemas import USER_FIELDS
from tests.helpers import assert_same, duck


def test_invoices_hold_every_line_once(spark, sf_mid):
    assert_same(invoices.assemble_invoices(spark, sf_mid), duck(sf_mid), invoices.INVOICES_SQL)


def test_profiles_cover_all_orders_and_ids(spark, sf_mid):
    profiles = {r.account_id: r for r in customers.customer_profiles(spark, sf_mid).collect()}
    lines = dedupe_order_lines(spark, sf_mid).where("user_id IS NOT NULL").collect()
    roots = {r.id: r.root_id for r in merge_chain_roots(spark, sf_mid).collect()}
    events = distinct_events(spark, sf_mid).where("user_id IS NOT NULL").collect()

    def account(user):
        root = roots.get(user)
        return user if root is None else root

    want: dict[int, list] = {}
    for user in {*roots, *(r.user_id for r in lines), *(r.user_id for r in events)}:
        want.setdefault(account(user), [0, 0, 0])[0] += 1
    for r in lines:
        want[account(r.user_id)][1] += 1
    for r in events:
        want[account(r.user_id)][2] += 1
    assert {a: [p.user_ids, p.order_lines, p.events] for a, p in profiles.items()} == want


def user_message(**fields) -> str:
    """A made-up user message."""
    record = {"id": 1, "firstName": "Ada", "lastName": "Doe", "emailAddress": "ada@shop.example", "createdAt": 5,
              "deletedAt": -1, "mergedAt": -1, "parentUserId": -1}
    return json.dumps(record | fields)


@pytest.fixture()
def messages(spark):
    rows = [
        ("users", 1, "1", user_message(note={"firstName": "kept", "n": 1.5}), 1),
        ("users", 2, "1", user_message(deletedAt=9), 2),
        ("users", 3, "1", '{"id": 1, "firstName": "Ad', 3),
        ("users", 4, "2", user_message(id=2, deletedAt=9), 1),
        ("users", 5, "2", user_message(id=2), 2),
        ("users", 6, None, "broken", 2),
        ("orders", 7, None, "{}", 2),
    ]
    return spark.createDataFrame(rows, "topic string, msg_id long, msg_key string, payload string, t long") \
        .withColumn("publish_time", F.timestamp_seconds("t")).drop("t")


def test_erasure_reaches_older_and_broken_messages(spark, messages):
    once = erasure.erase_users(messages)
    got = {r.msg_id: (r.erased, r.payload) for r in once.collect()}
    assert {m for m, (erased, _) in got.items() if erased} == {1, 2, 3}
    gone = {"firstName": None, "lastName": None, "emailAddress": None}
    assert json.loads(got[1][1]) == json.loads(user_message(note={"firstName": "kept", "n": 1.5}, **gone))
    assert json.loads(got[2][1]) == json.loads(user_message(deletedAt=9, **gone))
    assert got[3][1] == "" and got[5][1] == user_message(id=2) and got[6][1] == "broken"
    again = erasure.erase_users(once.withColumn("topic", F.lit("users")))
    assert {r.msg_id: (r.erased, r.payload) for r in again.collect()} == got


def test_sync_finds_new_and_changed_records(spark):
    shape = "id long, first_name string, last_name string, email_address string, created_at long, deleted_at long, merged_at long, parent_user_id long"
    held = spark.createDataFrame([(1, "Ada", None, "a@x", 1, None, None, None), (2, "Bo", "B", "b@x", 1, None, None, None)], shape)
    exported = spark.createDataFrame(
        [(1, "Ada", "", "a@x", 1, None, None, None), (2, "bo", "B", "b@x", 1, 7, None, None), (3, "Cy", "C", "c@x", 1, None, None, None)], shape
    )
    got = {r.id: (r.change, r.changed_fields) for r in export_sync.changes(exported, held, USER_FIELDS, "users").collect()}
    assert got == {2: ("changed", ["deleted_at", "first_name"]), 3: ("new", [])}
    assert export_sync.changes(exported, exported, USER_FIELDS, "users").count() == 0


def test_recommendations_beat_chance(spark, data_root):
    events = distinct_events(spark, f"{data_root}/sf0.1").checkpoint()
    rates = recommendations.hit_rates(events).first()
    chance = recommendations.LIST_LENGTH / events.select("product_id").distinct().count()
    assert rates.purchases >= 100 and rates.model > 5 * chance
    assert rates.model >= rates.popular


def test_habits_count_as_much_as_they_foretell(spark):
    """Made-up shoppers: some buy what they looked at weeks before, the others what is popular."""

    def events(returning):
        rows = []
        for user in range(60):
            rows += [(user, 100 + 7 * user + i, 1 + user % 3, "view", 1) for i in range(2)]
            rows += [(1000 + user, user % 5, 1 + user % 5 % 3, "purchase", 2)]
            rows.append((user, 100 + 7 * user if returning else user % 5, 1 + user % 3 if returning else 1 + user % 5 % 3, "purchase", 28))
        return spark.createDataFrame(rows, "user_id long, product_id long, category_id long, event_type string, day int") \
            .withColumn("event_time", F.expr("timestamp_seconds(day * 86400)"))

    assert recommendations.fit(events(True)).returning > 0.8
    assert recommendations.fit(events(False)).returning < 0.05


def test_heavy_buyers_get_the_same_lists(spark, sf_small, monkeypatch):
    model = recommendations.fit(distinct_events(spark, sf_small))
    want = sorted(map(tuple, recommendations.recommend(model).collect()))
    monkeypatch.setattr(recommendations, "READY", 0)
    assert sorted(map(tuple, recommendations.recommend(model).collect())) == want


def test_every_user_gets_ten_unbought_products(spark, sf_mid):
    events = distinct_events(spark, sf_mid)
    lists = recommendations.product_recommendations(spark, sf_mid).collect()
    bought = {(r.user_id, r.product_id) for r in events.where("event_type = 'purchase'").collect()}
    users = {r.user_id for r in events.where("user_id IS NOT NULL").collect()}
    products = {r.product_id for r in events.collect()}
    assert not bought & {(r.user_id, r.product_id) for r in lists}
    for user in users:
        mine = sorted((r.rank, r.score, r.product_id) for r in lists if r.user_id == user)
        n = min(10, len(products - {p for u, p in bought if u == user}))
        assert [r[0] for r in mine] == list(range(1, n + 1)) and len({r[2] for r in mine}) == n
        assert all(a[1] >= b[1] for a, b in zip(mine, mine[1:]))
