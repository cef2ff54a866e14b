"""Streaming enrichment that holds an order until its user and its item have arrived.

The user and the item of an order are looked up independently.  An order that lacks one stays
in the output of its micro-batch as waiting, with what was found, and the next takes it up
again: the steps of ``sluice.streaming.deadlines``, without a deadline.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.deadlines import decided_orders, still_waiting, wait_step
from sluice.streaming.stepwise import start_steps


def start_waiting(
    orders: DataFrame, users: DataFrame, items: DataFrame, out: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Enrich three streams into ``out``.

    An order gets the records current when it arrived, or else the first to arrive later.
    There is no time limit, and a record once attached is never replaced.
    """
    return start_steps(orders, users, items, out, checkpoint, available_now=available_now, work=partial(wait_step, wait=None))


def _shaped(orders: DataFrame) -> DataFrame:
    return orders.select(
        "msg_id", "invoice_id", "line_item_id", "status", F.col("user.msg_id").alias("user_msg_id"),
        F.col("item.msg_id").alias("item_msg_id"), F.col("decided_at").alias("ready_at"),
    )


def complete_orders(spark: SparkSession, out: str) -> DataFrame:
    """``(msg_id, invoice_id, line_item_id, status, user_msg_id, item_msg_id, ready_at)`` of each
    order whose user and item are there."""
    return _shaped(decided_orders(spark, out))


def waiting_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders that still wait, with the record found so far, in the columns of ``complete_orders``."""
    return _shaped(still_waiting(spark, out))
