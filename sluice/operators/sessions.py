"""Gap-based sessions per key.

Events in one slot of time no longer than the gap always share a session, so they are
added up first, already before the shuffle.  What is left of a key is one row for each slot
in which it was active, some 17,000 a year at a gap of half an hour however busy the key is.
Only these rows are put in order to find where sessions begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, time: str, gap_seconds: int, counts: dict[str, Column]) -> DataFrame:
    """``(key, session_start, last_event, *counts)``: one row per session.

    A session ends when the next event of its key is more than ``gap_seconds`` later;
    events exactly that far apart share one.  ``counts`` names conditions and gives the
    number of the session's events that meet each.  Events whose key is NULL belong to no
    one's session and are dropped.
    """
    gap, at = gap_seconds * 1_000_000, F.unix_micros(time)
    slots = events.where(F.col(key).isNotNull()).groupBy(key, (at - F.pmod(at, F.lit(gap))).alias("slot")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), *(F.count_if(c).alias(name) for name, c in counts.items())
    )
    in_order = Window.partitionBy(key).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = slots.withColumn("opens", F.coalesce(pause > gap, F.lit(True)).cast("long"))
    return opened.withColumn("session", F.sum("opens").over(in_order)).groupBy(key, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last_event"), *(F.sum(name).alias(name) for name in counts)
    ).drop("session")
