from sluice.plans.active_users import rolling_active_users

from .helpers import duck

EXACT_ACTIVE_USERS_SQL = """
WITH d AS (SELECT CAST(event_time AS DATE) AS d, event_type, user_id FROM shop_events),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day, days, event_type, count(DISTINCT user_id)
FROM days, (VALUES (1), (7), (28)) AS spans(days), d
WHERE d.d <= day AND d.d > day - CAST(days AS INT) GROUP BY ALL"""


def test_estimates_are_close_to_exact_counts(spark, sf_mid):
    exact = {tuple(row[:3]): row[3] for row in duck(sf_mid).execute(EXACT_ACTIVE_USERS_SQL).fetchall()}
    found = {tuple(row[:3]): row[3] for row in rolling_active_users(spark, sf_mid).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= 0.1 * n for key, n in exact.items())
