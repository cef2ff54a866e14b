"""The enrichment in steps: each joins the orders of a span of time to stored tables.

A step looks its orders up in the current tables of users and items and in the records that
arrived with them, and then adds these records to the tables.  All of it runs in the JVM, as
joins.  A step may be a micro-batch of a live stream, or a day of a replayed history.  Each
reads the current tables once.  They are shuffled, never collected to be sent to all tasks:
that would pass them through the driver again with every step.

Every output is a table to which each step adds a folder of its own.  A step that failed runs
again and its first, incomplete folders are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.routing import ENRICHED, STATUSES
from sluice.plans.enrichment import route
from sluice.session import scratch_path
from sluice.sources.topics import decode_once, rejects_of
from sluice.streaming.current_table import add_changes, covering
from sluice.streaming.versions import read_batches, versions, write_version

T = TypeVar("T")
ORDERS, USERS, ITEMS, QUARANTINE, COUNTS = "orders", "users", "items", "quarantine", "counts"
COUNTS_DDL = "day date, users long, items long, orders long, undecodable long, enriched long, missing_user long, missing_item long"


def at_once(*jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs side by side, as small ones leave most of a cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]


def known_by(changes: DataFrame, table: str, step: int) -> DataFrame:
    """What an as-of lookup in ``step`` needs: the stored records of earlier steps, each key's
    current one among them, and its own ``changes``."""
    spark = changes.sparkSession
    return spark.read.schema(changes.schema).parquet(*covering(spark, table, 0, step)).unionByName(changes) if step else changes


def enrich_step(orders: DataFrame, users: DataFrame, items: DataFrame, out: str, step: int) -> dict[str, int]:
    """Enrich the orders of one step, in a folder for each status, and learn its users and items.

    Misses have neither record.  Steps count from 0 and follow each other in arrival order.
    Returns the number of orders with each status.
    """
    hit = F.col("status") == ENRICHED
    routed = route(orders, known_by(users, f"{out}/{USERS}", step), known_by(items, f"{out}/{ITEMS}", step), strategy="blocks").withColumns({name: F.when(hit, F.col(name)) for name in ("user", "item")})
    found = Observation()
    counted = routed.observe(found, *(F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES))
    at_once(
        lambda: write_version(counted, f"{out}/{ORDERS}", step, partition_by=["status"]),
        lambda: add_changes(users, f"{out}/{USERS}", step),
        lambda: add_changes(items, f"{out}/{ITEMS}", step),
    )
    return found.get


def enriched_orders(spark: SparkSession, out: str) -> DataFrame:
    """All orders that the steps so far have read, with their ``status``."""
    return read_batches(spark, f"{out}/{ORDERS}")


def start_steps(orders: DataFrame, users: DataFrame, items: DataFrame, out: str, checkpoint: str,
                available_now: bool = False, work: Callable = enrich_step, query_name: str | None = None,
                trigger_seconds: int = 60) -> StreamingQuery:
    """Enrich three streams; each micro-batch is a step with what has arrived on all of them.

    ``work`` does the step; it takes the arguments of ``enrich_step``."""
    streams = {"order": orders, "user": users, "item": items}

    def tagged(name: str) -> DataFrame:
        rows = streams[name].select(F.struct("*").alias(name))
        others = {other: F.lit(None).cast(stream.schema) for other, stream in streams.items() if other != name}
        return rows.withColumns(others).select(*streams)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.count()  # stored first, as jobs side by side would wait for each other's parts of it
        work(*(batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in streams), out, batch_id)
        batch.unpersist()

    merged = tagged("order").union(tagged("user")).union(tagged("item"))
    writer = merged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def replay_days(messages: DataFrame, out: str) -> DataFrame:
    """Replay raw topic messages day by day, by their publish time in UTC, and return each day's counts.

    ``out`` gets the orders, a quarantine of messages that do not decode, and the counts.
    After a stop it goes on with the first unfinished day, and later with days that are new.
    All messages still to be replayed are decoded at once, into tables with a folder a day.
    """
    spark = messages.sparkSession
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    finished = versions(spark, f"{out}/{COUNTS}")
    if finished:
        last = read_batches(spark, f"{out}/{COUNTS}").agg(F.max("day")).first()[0]
        messages = messages.where(F.to_date("publish_time") > F.lit(last))
    read: dict[date, dict[str, int]] = defaultdict(dict)
    for day, topic, n in messages.groupBy(F.to_date("publish_time"), "topic").count().collect():  # a few numbers a day
        read[day][topic] = n

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("day", F.to_date("publish_time"))
        path = scratch_path(spark, f"decoded-{name}")
        rows.write.partitionBy("day").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    decoded = at_once(*(partial(stored, topic, decode_once(messages, topic)) for topic in (ORDERS, USERS, ITEMS)))
    rejects = stored(QUARANTINE, rejects_of(messages, decoded))
    topics = [rows.where(F.col("reason").isNull()).drop("topic", "msg_key", "payload", "reason") for rows in decoded]
    for step, day in enumerate(sorted(read), len(finished)):
        *today, rejected = (rows.where(F.col("day") == F.lit(day)).drop("day") for rows in (*topics, rejects))
        found, _, undecodable = at_once(
            partial(enrich_step, *today, out, step), partial(write_version, rejected, f"{out}/{QUARANTINE}", step), rejected.count
        )
        row = (day, *(read[day].get(t, 0) for t in (USERS, ITEMS, ORDERS)), undecodable, *(found[s] for s in STATUSES))
        write_version(spark.createDataFrame([row], COUNTS_DDL), f"{out}/{COUNTS}", step)
    return read_batches(spark, f"{out}/{COUNTS}") if read or finished else spark.createDataFrame([], COUNTS_DDL)
