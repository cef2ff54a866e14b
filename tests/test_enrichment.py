import pytest

from sluice.plans import enrichment as E
from sluice.plans import enrichment_sql as Q
from tests.helpers import assert_same, duck

CASES = [
    (E.enrich_orders, Q.ENRICHED_ORDERS_SQL),
    (E.lookup_users, Q.ORDERS_WITH_USER_SQL),
    (E.lookup_items, Q.ORDERS_WITH_ITEM_SQL),
    (E.route_orders, Q.ROUTED_ORDERS_SQL),
    (E.dead_letters, Q.DEAD_LETTERS_SQL),
    (E.missing_users, Q.MISSING_USERS_SQL),
    (E.missing_items, Q.MISSING_ITEMS_SQL),
    (E.miss_report, Q.MISS_REPORT_SQL),
    (E.enrich_snapshot, Q.ENRICHED_AGAINST_SNAPSHOT_SQL),
    (E.enrich_as_of_event_time, Q.ENRICHED_AS_OF_CREATION_SQL),
    (E.enrich_from_position, Q.ROUTED_FROM_POSITION_SQL),
    (E.retry_candidates, Q.RETRY_CANDIDATES_SQL),
    (E.reprocess_dead_letters, Q.REPROCESSED_DEAD_LETTERS_SQL),
    (E.price_mismatch, Q.PRICE_MISMATCH_SQL),
    (E.deleted_user_orders, Q.DELETED_USER_ORDERS_SQL),
    (E.revenue_by_category_day, Q.REVENUE_BY_CATEGORY_DAY_SQL),
    (E.order_lateness_report, Q.ORDER_LATENESS_SQL),
    (E.never_arrived_keys, Q.NEVER_ARRIVED_KEYS_SQL),
    (E.enrich_events_items, Q.EVENTS_WITH_ITEM_SQL),
    (E.enrich_events_users, Q.EVENTS_WITH_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_statuses_partition_the_input(spark, sf_small):
    routed = E.route_orders(spark, sf_small)
    total = spark.read.parquet(f"{sf_small}/order_lines.parquet").count()
    counts = {r["status"]: r["count"] for r in routed.groupBy("status").count().collect()}
    assert sum(counts.values()) == total
    assert set(counts) <= {"enriched", "missing_user", "missing_item"}


@pytest.mark.parametrize("strategy", ["blocks", "scan", "broadcast"])
def test_both_lookup_strategies_route_alike(spark, sf_mid, strategy):
    from sluice.sources import tables

    routed = E.route(tables.order_lines(spark, sf_mid), tables.user_updates(spark, sf_mid),
                     tables.item_updates(spark, sf_mid), strategy=strategy)
    assert_same(routed.select(*E.ROUTE_COLUMNS), duck(sf_mid), Q.ROUTED_ORDERS_SQL)


@pytest.mark.parametrize("strategy", ["blocks", "scan", "broadcast"])
def test_both_strategies_on_odd_rows(spark, data_root, strategy):
    import os

    from sluice.sources import tables

    odd = os.path.join(data_root, "odd")
    routed = E.route(tables.order_lines(spark, odd), tables.user_updates(spark, odd),
                     tables.item_updates(spark, odd), strategy=strategy)
    assert_same(routed.select(*E.ROUTE_COLUMNS), duck(odd), Q.ROUTED_ORDERS_SQL)


def test_broadcast_is_refused_beyond_the_bounds(spark):
    from sluice.operators import lookup

    dims = spark.range(0, 200).selectExpr("id % 2 AS id", "id AS msg_id")
    assert not lookup._broadcastable(dims, "id")
    small = spark.range(0, 100).selectExpr("id", "id AS msg_id")
    assert lookup._broadcastable(small, "id")


def test_auto_strategy_measures_real_changelogs(spark, sf_small):
    from sluice.operators import lookup
    from sluice import schemas

    users = spark.read.parquet(f"{sf_small}/user_updates.parquet")
    assert lookup._broadcastable(users, "id", schemas.USER_FIELDS)
