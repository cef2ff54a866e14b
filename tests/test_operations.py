from sluice.plans import operations, operations_sql
from tests.helpers import assert_same, duck


def test_hot_keys_match_expected_sql(spark, sf_mid):
    assert_same(operations.hot_keys(spark, sf_mid), duck(sf_mid), operations_sql.HOT_KEYS_SQL)


def test_shares_are_fractions_of_the_day(spark, sf_mid):
    rows = operations.hot_keys(spark, sf_mid).where("dimension = 'order_user' AND rank = 1").collect()
    assert rows and all(0 < r["share"] <= 1 for r in rows)


def test_dimension_staleness_matches_expected_sql(spark, sf_mid):
    assert_same(operations.dimension_staleness(spark, sf_mid), duck(sf_mid),
                operations_sql.DIMENSION_STALENESS_SQL)
