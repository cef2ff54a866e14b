"""Hourly conversion: the order in which events arrive makes no difference."""

from collections import Counter

from sluice.plans import events
from sluice.streaming import conversion
from tests.helpers import norm


def expected(spark, base_dir):
    """The counts by way of the batch jobs that pair views and carts with purchases."""
    bought = {r.view_msg_id for r in events.interval_join_views_purchases(spark, base_dir).collect()}
    bought |= {r.cart_msg_id for r in events.cart_to_purchase(spark, base_dir).where("purchase_msg_id IS NOT NULL").collect()}
    counts = Counter()
    looks = events.distinct_events(spark, base_dir).where("user_id IS NOT NULL AND event_type IN ('view', 'cart')").collect()
    for r in looks:
        hour = (r.event_time.replace(minute=0, second=0, microsecond=0), r.category_id)
        counts[hour, r.event_type] += 1
        counts[hour, r.event_type, "bought"] += r.msg_id in bought
    return {norm((*hour, counts[hour, "view"], counts[hour, "view", "bought"], counts[hour, "cart"], counts[hour, "cart", "bought"]))
            for hour in {key[0] for key in counts}}


def test_late_streams_correct_the_counts(spark, sf_small, scratch_dir):
    rows = spark.read.parquet(f"{sf_small}/shop_events.parquet")
    parts = [rows.where("event_type = 'cart'"), rows.where("false"), rows.where("event_type = 'view' AND msg_id % 2 = 0"),
             rows.where("event_type = 'purchase'"), rows.where("event_type = 'view'")]
    for step, part in enumerate(parts):
        conversion.conversion_step(part, scratch_dir, step)
        if step == 2:
            early = conversion.hourly_conversion(spark, scratch_dir).collect()
            assert early and not any(r.views_bought or r.carts_bought for r in early)
    conversion.conversion_step(parts[-1], scratch_dir, len(parts) - 1)  # runs again, as after a failure
    got = conversion.hourly_conversion(spark, scratch_dir).collect()
    assert {norm(tuple(r)) for r in got} == expected(spark, sf_small) and len(got) == len({r[:2] for r in got})
