import math

import pytest

from sluice.plans import events as V
from sluice.plans import events_sql as Q
from tests.helpers import assert_same, duck

CASES = [
    (V.window_tumbling, Q.WINDOW_TUMBLING_SQL),
    (V.window_sliding, Q.WINDOW_SLIDING_SQL),
    (V.window_session, Q.WINDOW_SESSION_SQL),
    (V.interval_join_views_purchases, Q.INTERVAL_JOIN_SQL),
    (V.cart_to_purchase, Q.CART_TO_PURCHASE_SQL),
    (V.session_funnel, Q.SESSION_FUNNEL_SQL),
    (V.cart_abandonment, Q.CART_ABANDONMENT_SQL),
    (V.conversion_by_category, Q.CONVERSION_BY_CATEGORY_SQL),
    (V.top_products_per_day, Q.TOP_PRODUCTS_PER_DAY_SQL),
    (V.purchase_revenue_hourly, Q.PURCHASE_REVENUE_HOURLY_SQL),
    (V.repeat_buyers, Q.REPEAT_BUYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_distinct_user_estimates_within_tolerance(spark, sf_mid):
    exact = {(r["window_start"], r["event_type"]): (r["events"], r["users"])
             for r in V.window_tumbling(spark, sf_mid).collect()}
    approx = V.approx_distinct_users_per_window(spark, sf_mid).collect()
    assert len(approx) == len(exact)
    for r in approx:
        events, users = exact[(r["window_start"], r["event_type"])]
        assert r["events"] == events
        assert abs(r["users_estimate"] - users) <= 0.1 * users


def test_price_percentiles_within_rank_tolerance(spark, sf_mid):
    con = duck(sf_mid)
    prices = {}
    for cat, price in con.execute(
        "SELECT category_code, price FROM (SELECT DISTINCT ON (msg_id) * FROM shop_events) "
        "WHERE event_type = 'purchase' AND price >= 0"
    ).fetchall():
        prices.setdefault(cat, []).append(price)
    got = {r["category_code"]: r for r in V.approx_price_percentiles(spark, sf_mid).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat]["purchases"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            want = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert ranks and min(abs(k - want) for k in ranks) <= tol
