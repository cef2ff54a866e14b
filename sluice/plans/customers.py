"""Customer accounts: one profile for all the user ids that were merged into an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.lookup import latest_per_key
from sluice.plans.dimensions import dedupe_order_lines, merge_chain_roots
from sluice.plans.enrichment import cents
from sluice.sources import tables

MONEY = "decimal(38,2)"


def customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, spend and shop activity per surviving account.

    Every user id seen in the users, orders or events belongs to the account at the end of
    its chain of merges, or is an account of its own where that has no end.  Orders and
    events are first summed per user id, so a busy customer is small before the merge.
    """
    users = tables.user_updates(spark, base_dir)
    known = users.select("id").distinct()
    orders = dedupe_order_lines(spark, base_dir).where("user_id IS NOT NULL").groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum(cents(F.col("price"))).cast(MONEY).alias("spend"),
        F.min("created_at").alias("first_order"), F.max("created_at").alias("last_order"),
    )
    events = (
        tables.shop_events(spark, base_dir).where("user_id IS NOT NULL")
        .select(F.col("user_id").alias("id"), "msg_id", "event_time").distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("events"), F.max("event_time").alias("last_event"))
    )
    per_user = known.join(orders, "id", "full").join(events, "id", "full")
    account = F.coalesce("root_id", "id").alias("account_id")
    profiles = (
        per_user.join(merge_chain_roots(spark, base_dir).select("id", "root_id"), "id", "left")
        .groupBy(account).agg(
            F.count(F.lit(1)).alias("user_ids"),
            F.coalesce(F.sum("order_lines"), F.lit(0)).alias("order_lines"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
            F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("events"), F.max("last_event").alias("last_event"),
        )
    )
    emails = latest_per_key(users).select(F.col("id").alias("account_id"), "email_address")
    return profiles.join(emails, "account_id", "left").select(
        "account_id", "user_ids", "email_address", "order_lines", "spend", "first_order", "last_order", "events", "last_event",
    )
