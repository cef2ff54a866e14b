"""Enrichment that lets an order wait for its user and item, but only for so long.

The work is done in steps (see ``sluice.streaming.stepwise``).  An order that lacks a record
stays in the output of its step as waiting, with what was found.  The next step takes it up
again, and writes it as enriched, as a miss once its deadline has passed, or as still waiting.
So each order is decided once, and a restart finds the waiting ones where they were.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.lookup import asof_lookup
from sluice.operators.routing import ENRICHED, status
from sluice.streaming.current_table import add_changes
from sluice.streaming.stepwise import ITEMS, ORDERS, USERS, at_once, known_by
from sluice.streaming.versions import read_batches, versions, write_version

WAITING = "waiting"
RECORD = "struct<msg_id: long, publish_time: timestamp>"
LINES = (
    "msg_id long, invoice_id long, line_item_id long, user_id long, item_id long, publish_time timestamp, deadline timestamp, "
    f"user {RECORD}, item {RECORD}, decided_at timestamp, status string"
)
FOUND_COLUMNS = ["msg_id", "invoice_id", "line_item_id", "user_id", "item_id", "publish_time", "deadline", "user", "item"]


def wait_step(orders: DataFrame, users: DataFrame, items: DataFrame, out: str, step: int, wait: str | None = "7 days") -> None:
    """Decide the orders of one step and those that still wait from earlier ones.

    An order gets the record current at its arrival, or else the first to arrive within
    ``wait``, or at any time if that is None; a record arriving at the deadline counts.  A
    null key finds nothing.
    """
    spark = orders.sparkSession
    deadline = F.lit(None).cast("timestamp") if wait is None else F.col("publish_time") + F.expr(f"INTERVAL {wait}")
    found = orders.withColumn("deadline", deadline)
    changed = {"user": (USERS, users), "item": (ITEMS, items)}
    for name, (table, changes) in changed.items():
        found = asof_lookup(
            found, known_by(changes, f"{out}/{table}", step), fact_key=f"{name}_id", dim_key="id", fields=["msg_id", "publish_time"],
            name=name, strategy="blocks", counted=orders,
        )
    if step:
        found = found.select(FOUND_COLUMNS).unionByName(still_waiting(spark, out, step - 1).select(FOUND_COLUMNS))
    for name, (_, changes) in changed.items():
        # An order without a record has had none of its key before, so the first one now is the first of all.
        first = changes.groupBy(F.col("id").alias(f"{name}_id")).agg(F.min(F.struct("publish_time", "msg_id")).alias("first"))
        before_deadline = F.col("first").isNotNull() if wait is None else F.col("first.publish_time") <= F.col("deadline")
        in_time = F.when(before_deadline, F.struct("first.msg_id", "first.publish_time"))
        found = found.join(first, f"{name}_id", "left").withColumn(name, F.coalesce(name, in_time)).drop("first")
    times = [rows.select("publish_time") for rows in (orders, users, items)]
    now = times[0].union(times[1]).union(times[2]).agg(F.max("publish_time")).first()[0]
    open_still = F.lit(True) if now is None or wait is None else F.col("deadline") > F.lit(now)
    outcome = status(F.col("user"), F.col("item"))
    decided = found.withColumn("status", F.when((outcome != ENRICHED) & open_still, WAITING).otherwise(outcome)).withColumn(
        "decided_at",
        F.when(F.col("status") == ENRICHED, F.greatest("publish_time", "user.publish_time", "item.publish_time"))
        .when(F.col("status") != WAITING, F.col("deadline")),
    )
    at_once(
        partial(write_version, decided.select(*FOUND_COLUMNS, "decided_at", "status"), f"{out}/{ORDERS}", step, ["status"]),
        partial(add_changes, users, f"{out}/{USERS}", step), partial(add_changes, items, f"{out}/{ITEMS}", step),
    )


def still_waiting(spark: SparkSession, out: str, step: int | None = None) -> DataFrame:
    """The orders that wait after ``step``, by default the last one."""
    found = versions(spark, f"{out}/{ORDERS}")
    return spark.read.schema(LINES).parquet(found[max(found) if step is None else step]).where(F.col("status") == WAITING)


def decided_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders that are enriched or have missed their deadline."""
    return read_batches(spark, f"{out}/{ORDERS}", LINES).where(F.col("status") != WAITING)
