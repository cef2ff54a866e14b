"""Items bought together, and the forecast of demand."""

import datetime as dt

import pytest

from sluice.plans import baskets, forecast
from tests.helpers import assert_same, duck, spark_rows


def test_pairs_match_expected_sql(spark, sf_mid):
    assert_same(baskets.bought_together(spark, sf_mid), duck(sf_mid), baskets.BOUGHT_TOGETHER_SQL)


def test_large_invoices_are_paired_in_parts(spark):
    lines = spark.createDataFrame([(i % 3, item) for i in range(3) for item in [*range(i, 30), None, i]], "invoice_id long, item_id long")
    assert spark_rows(baskets.item_pairs(lines, part_items=4)) == spark_rows(baskets.item_pairs(lines))


@pytest.mark.parametrize("size", ["sf_small", "sf_mid"])
def test_forecast_beats_the_week_before(spark, request, size):
    errors = forecast.held_out_errors(forecast.order_history(spark, request.getfixturevalue(size))).first()
    assert errors.units >= 100 and errors.model < errors.week_before


def test_forecast_covers_every_item_and_day(spark, sf_mid):
    daily = forecast.order_history(spark, sf_mid)
    last = max(r.day for r in daily.collect())
    rows = forecast.demand_forecast(spark, sf_mid).collect()
    items = {r.item_id for r in daily.collect()}
    assert {(r.item_id, r.day) for r in rows} == {(i, last + dt.timedelta(days=d)) for i in items for d in range(1, 8)}
    assert len(rows) == 7 * len(items) and all(0 <= r.units < float("inf") for r in rows)


def daily(spark, units):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(1, start + dt.timedelta(days=d), n) for d, n in enumerate(units) if n], "item_id long, day date, units long")


def test_weekly_pattern_and_short_histories(spark, scratch_dir):
    weekends = daily(spark, [1, 1, 1, 1, 1, 9, 9] * 20)
    model = forecast.fit(weekends)
    model.save(spark, f"{scratch_dir}/model")
    assert forecast.DemandModel.load(spark, f"{scratch_dir}/model") == model
    units = [r.units for r in forecast.forecast(model, weekends).orderBy("day").collect()]
    assert min(units[5:]) > 3 * max(units[:5]) and sum(units) == pytest.approx(23, rel=0.05)
    one_day = daily(spark, [3])
    assert sum(r.units for r in forecast.forecast(forecast.fit(one_day), one_day).collect()) == pytest.approx(21)
    assert forecast.fit(daily(spark, [])) is None and forecast.held_out_errors(one_day).count() == 0
