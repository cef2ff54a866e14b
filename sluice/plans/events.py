"""Shop event analytics: time windows, sessions, time-bounded joins, funnels and
rankings over view, cart, remove_from_cart and purchase events.

Every job first drops redelivered copies (same ``msg_id``), so each event counts once.
Times are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.dedupe import drop_redeliveries
from sluice.operators.intervals import interval_join
from sluice.operators.sessions import sessions
from sluice.sources import tables

VIEW, CART, REMOVE, PURCHASE = "view", "cart", "remove_from_cart", "purchase"


def distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop events, one row per message id."""
    return drop_redeliveries(tables.shop_events(spark, base_dir))


def cents(c):
    """A price as an exact decimal rounded to cents (half up)."""
    return c.cast("decimal(38,2)")


def windowed_counts(events: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Events and distinct non-NULL users per time window and event type."""
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return events.groupBy(w.alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "event_type", "events", "users",
    )


def window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event counts and distinct users per event type."""
    return windowed_counts(distinct_events(spark, base_dir), "1 hour")


def window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hour windows every 15 minutes: event counts and distinct users per type."""
    return windowed_counts(distinct_events(spark, base_dir), "1 hour", "15 minutes")


SESSION_GAP_SECONDS = 30 * 60


def window_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user activity sessions, split by more than 30 minutes of inactivity."""
    events = drop_redeliveries(tables.shop_events(spark, base_dir).where("user_id IS NOT NULL"))
    found = sessions(
        events, "user_id", "event_time", SESSION_GAP_SECONDS,
        {"events": F.lit(True), "purchases": F.col("event_type") == PURCHASE},
    )
    end = F.col("last_event") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    return found.select("user_id", "session_start", end.alias("session_end"), "events", "purchases")


def _typed(events: DataFrame, event_type: str, prefix: str) -> DataFrame:
    return events.where(
        (F.col("event_type") == event_type) & F.col("user_id").isNotNull()
    ).select(
        "user_id", "product_id",
        F.col("msg_id").alias(f"{prefix}_msg_id"),
        F.col("event_time").alias(f"{prefix}_time"),
    )


def interval_join_views_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product view paired with the same user's purchases of that product within
    the following hour (both ends included)."""
    events = distinct_events(spark, base_dir)
    views, buys = _typed(events, VIEW, "view"), _typed(events, PURCHASE, "purchase")
    pairs = interval_join(views, buys, ["user_id", "product_id"], "view_time", "purchase_time", 0, 3600)
    return pairs.select("user_id", "product_id", "view_msg_id", "purchase_msg_id",
                        "view_time", "purchase_time")


def cart_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each add-to-cart, the first purchase of that product by that user within 30
    minutes, if any."""
    events = distinct_events(spark, base_dir)
    carts, buys = _typed(events, CART, "cart"), _typed(events, PURCHASE, "purchase")
    pairs = interval_join(carts, buys, ["user_id", "product_id"], "cart_time", "purchase_time",
                          0, 1800, how="left")
    first = pairs.groupBy("cart_msg_id", "user_id", "product_id", "cart_time").agg(
        # The ordering is NULL for a cart without a partner, so min_by skips it.
        F.min_by(F.struct("purchase_msg_id", "purchase_time"),
                 F.when(F.col("purchase_msg_id").isNotNull(),
                        F.struct("purchase_time", "purchase_msg_id"))).alias("p")
    )
    return first.select("cart_msg_id", "user_id", "product_id", "cart_time",
                        F.col("p.purchase_msg_id").alias("purchase_msg_id"),
                        F.col("p.purchase_time").alias("purchase_time"))


def _session_summary(events: DataFrame) -> DataFrame:
    t = F.col("event_type")
    return events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.when(t == VIEW, 1)).alias("views"),
        F.count(F.when(t == CART, 1)).alias("carts"),
        F.count(F.when(t == REMOVE, 1)).alias("removes"),
        F.count(F.when(t == PURCHASE, 1)).alias("purchases"),
        F.sum(F.when((t == CART) & (F.col("price") >= 0), cents(F.col("price")))).alias("cart_value"),
    )


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel per browser session: views, carts, removals, purchases, furthest stage."""
    s = _session_summary(distinct_events(spark, base_dir))
    stage = (F.when(F.col("purchases") > 0, "purchase").when(F.col("carts") > 0, "cart")
             .when(F.col("views") > 0, "view").otherwise("other"))
    return s.select("user_session", "user_id", "first_event", "last_event", "views", "carts",
                    "removes", "purchases", stage.alias("stage"))


def cart_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions that put items in the cart but bought nothing, and the value left."""
    s = _session_summary(distinct_events(spark, base_dir))
    return s.where((F.col("carts") > 0) & (F.col("purchases") == 0)).select(
        "user_session", "user_id", "carts",
        F.col("cart_value").cast("decimal(38,2)").alias("cart_value"),
        "last_event",
    )


def conversion_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: distinct viewers, distinct buyers and buyers / viewers."""
    events = distinct_events(spark, base_dir).where(F.col("user_id").isNotNull())
    t = F.col("event_type")
    agg = events.groupBy("category_code").agg(
        F.countDistinct(F.when(t == VIEW, F.col("user_id"))).alias("viewers"),
        F.countDistinct(F.when(t == PURCHASE, F.col("user_id"))).alias("buyers"),
    )
    return agg.withColumn(
        "conversion",
        F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")).cast("double"),
    )


TOP_PRODUCTS = 10


def top_products_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most purchased products of each UTC day (ties: smaller product id)."""
    buys = distinct_events(spark, base_dir).where(F.col("event_type") == PURCHASE)
    daily = buys.groupBy(F.to_date("event_time").alias("day"), "product_id") \
        .agg(F.count(F.lit(1)).alias("purchases"))
    w = Window.partitionBy("day").orderBy(F.col("purchases").desc(), F.col("product_id").asc())
    return daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_PRODUCTS) \
        .select("day", F.col("rank").cast("int"), "product_id", "purchases")


def _valid_purchases(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == PURCHASE) & (F.col("price") >= 0))


def purchase_revenue_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly purchases, distinct buyers and revenue per product category."""
    buys = _valid_purchases(distinct_events(spark, base_dir))
    return buys.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "category_code").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("user_id").alias("buyers"),
        F.sum(cents(F.col("price"))).cast("decimal(38,2)").alias("revenue"),
    )


def repeat_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who bought on at least two different UTC days, and their purchase span."""
    buys = distinct_events(spark, base_dir).where(
        (F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull()
    )
    per_user = buys.groupBy("user_id").agg(
        F.countDistinct(F.to_date("event_time")).alias("purchase_days"),
        F.count(F.lit(1)).alias("purchases"),
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"),
    )
    return per_user.where(F.col("purchase_days") >= 2)


# Relative standard deviation of the distinct-user sketch; estimates stay well
# inside 10% of the exact count.
DISTINCT_USERS_RSD = 0.02


def approx_distinct_users_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly windows per event type with an approximate distinct-user count, the
    aggregate a stream can keep."""
    events = distinct_events(spark, base_dir)
    return events.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", DISTINCT_USERS_RSD).alias("users_estimate"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "event_type", "events", "users_estimate")


# Accuracy of the quantile sketch: rank error about n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile purchase price per category."""
    buys = _valid_purchases(distinct_events(spark, base_dir))
    q = F.percentile_approx("price", [0.5, 0.95], PERCENTILE_ACCURACY)
    return buys.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("purchases"), q.alias("q")
    ).select("category_code", "purchases", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
