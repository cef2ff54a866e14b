"""Order enrichment: attach to each order line the user and item current at its arrival.

Arrival order is ``publish_time`` then ``msg_id``.  A user or item record published
at the same instant as an order counts as arriving before it.  The enrichment keeps
every order row (redelivered copies included), never revises an order when later
records arrive, and routes each order to exactly one of three outcomes:
``enriched``, ``missing_user`` (no user yet; the item is not consulted) or
``missing_item`` (user found, item not yet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators.lookup import asof_lookup, latest_per_key, snapshot_lookup
from sluice.operators.routing import ENRICHED, MISSING_ITEM, MISSING_USER, status, with_status
from sluice.sources import tables

ENRICHED_COLUMNS = ["invoice_id", "line_item_id", "user", "item", "created_at", "paid_at"]
ROUTE_COLUMNS = [
    "msg_id", "publish_time", "invoice_id", "line_item_id", "user_id", "item_id",
    "created_at", "paid_at", "status", "missing_key",
]


def lookup_user(orders: DataFrame, users: DataFrame, *, fact_time: str = "publish_time",
                strategy: str = "auto") -> DataFrame:
    """``orders`` plus ``user``: the user record current at ``fact_time``, or NULL."""
    return asof_lookup(
        orders, users, fact_key="user_id", dim_key="id", fields=schemas.USER_FIELDS,
        name="user", fact_time=fact_time, strategy=strategy,
    )


def lookup_item(orders: DataFrame, items: DataFrame, *, fact_time: str = "publish_time",
                strategy: str = "auto", counted: DataFrame | None = None) -> DataFrame:
    """``orders`` plus ``item``: the item record current at ``fact_time``, or NULL."""
    return asof_lookup(
        orders, items, fact_key="item_id", dim_key="id", fields=schemas.ITEM_FIELDS,
        name="item", fact_time=fact_time, strategy=strategy, counted=counted,
    )


def route(orders: DataFrame, users: DataFrame, items: DataFrame,
          strategy: str = "auto") -> DataFrame:
    """Every order with ``user``, ``item``, ``status`` and ``missing_key``.

    The two lookups run one after the other, user first, as the order of the chain
    decides the miss reason.  The item lookup runs for every order; the status only
    consults it when the user was found.
    """
    return with_status(lookup_item(lookup_user(orders, users, strategy=strategy), items,
                                   strategy=strategy, counted=orders))


def enriched(routed: DataFrame) -> DataFrame:
    """The final enriched-order shape of the rows that found both records."""
    return routed.where(F.col("status") == ENRICHED).select(*ENRICHED_COLUMNS)


def dead_letter_rows(routed: DataFrame) -> DataFrame:
    """Miss records: the enriched-order shape with both records NULL, plus the reason."""
    return routed.where(F.col("status") != ENRICHED).select(
        "invoice_id", "line_item_id",
        F.lit(None).cast(schemas.USER).alias("user"),
        F.lit(None).cast(schemas.ITEM).alias("item"),
        "created_at", "paid_at", "status", "missing_key",
    )


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.order_lines(spark, base_dir),
        tables.user_updates(spark, base_dir),
        tables.item_updates(spark, base_dir),
    )


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return route(*_inputs(spark, base_dir))


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully enriched order lines: the order's ids and times, its user and its item."""
    return enriched(_routed(spark, base_dir))


def enriched_and_missed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line in the enriched-order shape with its status and missed key, so that
    one run can write enriched orders and dead letters.  A missed line has neither record."""
    hit = F.col("status") == ENRICHED
    return _routed(spark, base_dir).select(
        "invoice_id", "line_item_id", F.when(hit, F.col("user")).alias("user"), F.when(hit, F.col("item")).alias("item"),
        "created_at", "paid_at", "status", "missing_key",
    )


def lookup_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with the user record current at its arrival (NULL when none)."""
    orders, users, _ = _inputs(spark, base_dir)
    return lookup_user(orders, users)


def lookup_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with the item record current at its arrival, whatever its user."""
    orders, _, items = _inputs(spark, base_dir)
    return lookup_item(orders, items)


def route_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line tagged enriched, missing_user or missing_item, with the missed key."""
    return _routed(spark, base_dir).select(*ROUTE_COLUMNS)


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Miss records of every order line whose user or item was not yet known."""
    return dead_letter_rows(_routed(spark, base_dir))


def _misses(spark: SparkSession, base_dir: str, which: str) -> DataFrame:
    return _routed(spark, base_dir).where(F.col("status") == which).select(
        "msg_id", "invoice_id", "line_item_id", "created_at", "paid_at", "missing_key"
    )


def missing_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose user had not arrived when the order did, whatever the item."""
    orders, users, _ = _inputs(spark, base_dir)
    return lookup_user(orders, users).where(F.col("user").isNull()).select(
        "msg_id", "invoice_id", "line_item_id", "created_at", "paid_at",
        F.col("user_id").alias("missing_key"),
    )


def missing_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose user was found but whose item had not arrived yet."""
    return _misses(spark, base_dir, MISSING_ITEM)


def miss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed order lines counted per miss reason and missing key, first and last seen."""
    routed = _routed(spark, base_dir).where(F.col("status") != ENRICHED)
    return routed.groupBy("status", "missing_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def enrich_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines enriched against the final user and item tables (both found)."""
    orders, users, items = _inputs(spark, base_dir)
    looked = snapshot_lookup(
        snapshot_lookup(orders, latest_per_key(users), fact_key="user_id",
                        fields=schemas.USER_FIELDS, name="user"),
        latest_per_key(items), fact_key="item_id", fields=schemas.ITEM_FIELDS, name="item",
    )
    return looked.where(F.col("user").isNotNull() & F.col("item").isNotNull()).select(
        *ENRICHED_COLUMNS
    )


def enrich_as_of_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time backfill: the records that had arrived by each order's creation."""
    orders, users, items = _inputs(spark, base_dir)
    looked = asof_lookup(
        asof_lookup(orders, users, fact_key="user_id", dim_key="id", fields=["msg_id"],
                    name="user", fact_time="created_at"),
        items, fact_key="item_id", dim_key="id", fields=["msg_id"], name="item",
        fact_time="created_at",
    )
    st = status(F.col("user"), F.col("item"))
    return looked.select(
        "msg_id", "invoice_id", "line_item_id", st.alias("status"),
        F.col("user.msg_id").alias("user_msg_id"),
        F.when(F.col("user").isNotNull(), F.col("item.msg_id")).alias("item_msg_id"),
    )


# Start position of the orders topic for enrich_from_position.
DEFAULT_START = "2024-05-15 00:00:00"


def enrich_from_position(
    spark: SparkSession, base_dir: str, start: str = DEFAULT_START
) -> DataFrame:
    """Route the orders published after ``start`` (UTC); users and items are replayed
    from their first record, so versions published before ``start`` still count."""
    orders, users, items = _inputs(spark, base_dir)
    start_ts = F.to_timestamp(F.lit(start))
    consumed = orders.where(F.col("publish_time") > start_ts)
    return route(consumed, users, items).select(*ROUTE_COLUMNS)


def retry_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed order lines whose missing user or item arrived later, and the wait.

    A missed key had no record at or before the order, so every record of it is later
    and the first one to arrive is the key's first arrival overall: a per-key minimum,
    joined to the misses.
    """
    orders, users, items = _inputs(spark, base_dir)
    routed = route(orders, users, items).where(
        (F.col("status") != ENRICHED) & F.col("missing_key").isNotNull()
    )
    first_user = users.groupBy("id").agg(F.min("publish_time").alias("first_arrival")) \
        .withColumn("dim", F.lit(MISSING_USER))
    first_item = items.groupBy("id").agg(F.min("publish_time").alias("first_arrival")) \
        .withColumn("dim", F.lit(MISSING_ITEM))
    firsts = first_user.unionByName(first_item)
    joined = routed.join(
        firsts,
        (routed["missing_key"] == firsts["id"]) & (routed["status"] == firsts["dim"]),
        "inner",
    ).where(F.col("first_arrival") > F.col("publish_time"))
    return joined.select(
        "msg_id", "line_item_id", "status", "missing_key",
        F.col("publish_time").alias("order_arrival"),
        F.col("first_arrival").alias("key_arrival"),
        ((F.unix_micros("first_arrival") - F.unix_micros("publish_time")) / 1000)
        .cast("long").alias("wait_ms"),
    )


def reprocess_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay missed order lines against the final user and item tables."""
    orders, users, items = _inputs(spark, base_dir)
    missed = route(orders, users, items).where(F.col("status") != ENRICHED).select(
        "msg_id", "invoice_id", "line_item_id", "user_id", "item_id",
        F.col("status").alias("first_status"),
    )
    now = snapshot_lookup(
        snapshot_lookup(missed, latest_per_key(users), fact_key="user_id",
                        fields=schemas.USER_FIELDS, name="user_now"),
        latest_per_key(items), fact_key="item_id", fields=schemas.ITEM_FIELDS, name="item_now",
    )
    st = status(F.col("user_now"), F.col("item_now"))
    ok = st == ENRICHED
    return now.select(
        "msg_id", "invoice_id", "line_item_id", "first_status", st.alias("status_now"),
        F.when(ok, F.col("user_now")).alias("user"),
        F.when(ok, F.col("item_now")).alias("item"),
    )


def price_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched order lines whose paid price differs from the catalogue price by more
    than half a cent."""
    routed = _routed(spark, base_dir).where(F.col("status") == ENRICHED)
    diff = F.col("price") - F.col("item.price")
    return routed.where(
        F.col("price").isNotNull() & F.col("item.price").isNotNull() & (F.abs(diff) > 0.005)
    ).select(
        "msg_id", "line_item_id", "item_id",
        F.col("price").alias("order_price"),
        F.col("item.price").alias("catalogue_price"),
        diff.alias("diff"),
    )


def deleted_user_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched order lines whose user record is marked deleted or merged."""
    routed = _routed(spark, base_dir).where(F.col("status") == ENRICHED)
    return routed.where(
        F.col("user.deleted_at").isNotNull() | F.col("user.merged_at").isNotNull()
    ).select(
        "msg_id", "line_item_id", "user_id",
        F.col("user.deleted_at").alias("deleted_at"),
        F.col("user.merged_at").alias("merged_at"),
        F.col("user.parent_user_id").alias("parent_user_id"),
    )


def cents(c):
    """A price as an exact decimal rounded to cents (half up)."""
    return c.cast("decimal(38,2)")


def revenue_by_category_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily enriched lines, distinct buyers and catalogue revenue per item category."""
    rows = enrich_orders(spark, base_dir)
    return rows.groupBy(
        F.to_date("created_at").alias("day"), F.col("item.category").alias("category")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("user.id").alias("buyers"),
        F.sum(cents(F.col("item.price"))).cast("decimal(38,2)").alias("amount"),
    )


def order_lateness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of order creation: late (over 5 s) and early arrivals, greatest lateness."""
    orders = tables.order_lines(spark, base_dir)
    lateness_us = F.unix_micros("publish_time") - F.unix_micros("created_at")
    return orders.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(lateness_us > 5_000_000, 1)).alias("late_orders"),
        F.count(F.when(lateness_us < 0, 1)).alias("early_orders"),
        F.max(F.floor(lateness_us / 1000)).cast("long").alias("max_lateness_ms"),
    )


def never_arrived_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and item ids referenced by orders that never get any record at all."""
    orders, users, items = _inputs(spark, base_dir)

    def orphans(key: str, dims: DataFrame, dimension: str) -> DataFrame:
        refs = orders.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_id")) \
            .agg(F.count(F.lit(1)).alias("orders"))
        known = dims.select(F.col("id").alias("key_id")).distinct()
        return refs.join(known, "key_id", "left_anti").select(
            F.lit(dimension).alias("dimension"), "key_id", "orders"
        )

    return orphans("user_id", users, "user").unionByName(orphans("item_id", items, "item"))


def _events_lookup(spark: SparkSession, base_dir: str, dim_table: str, key: str,
                   fields: list[str], name: str) -> DataFrame:
    events = tables.shop_events(spark, base_dir).dropDuplicates(["msg_id"])
    dims = tables.read_table(spark, base_dir, dim_table)
    return asof_lookup(events, dims, fact_key=key, dim_key="id", fields=fields, name=name)


def enrich_events_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop event with the catalogue record of its product current at arrival."""
    looked = _events_lookup(spark, base_dir, "item_updates", "product_id",
                            ["msg_id", "name", "category", "price"], "item")
    return looked.select(
        "msg_id", "event_type", "product_id",
        F.col("item.msg_id").alias("item_msg_id"),
        F.col("item.name").alias("item_name"),
        F.col("item.category").alias("item_category"),
        F.col("item.price").alias("catalogue_price"),
    )


def enrich_events_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop event with the user record current at arrival."""
    looked = _events_lookup(spark, base_dir, "user_updates", "user_id",
                            ["msg_id", "email_address", "deleted_at"], "user")
    return looked.select(
        "msg_id", "user_id",
        F.col("user.msg_id").alias("user_msg_id"),
        F.col("user.email_address").alias("email_address"),
        F.col("user.deleted_at").alias("deleted_at"),
    )
