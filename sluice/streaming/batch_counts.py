"""What each micro-batch of the enrichment did, as a table that grows while the stream runs.

The counts are observed in the write itself, so they cost no further job over the orders.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryIdleEvent, QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent, StreamingQueryListener,
)

from sluice.operators.routing import STATUSES
from sluice.streaming.versions import read_batches, write_version

COUNTS_DDL = f"batch long, started timestamp, read long, {', '.join(f'{s} long' for s in STATUSES)}, dropped_late long, seconds double"


#: Counts of batches that Spark has not reported yet, by query and batch; filled while someone listens.
unreported: dict[tuple[str, int], dict[str, int]] = {}
listeners: list[BatchCounts] = []


def with_counts(routed: DataFrame, counts: Observation) -> DataFrame:
    """``routed`` orders; ``counts`` gets how many have each status once they are written."""
    return routed.observe(counts, *(F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES))


def report_counts(spark: SparkSession, batch: int, counts: dict[str, int]) -> None:
    """Keep the counts of a micro-batch, from within its work, until Spark reports that it has ended."""
    if listeners:
        unreported[spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch] = counts


class BatchCounts(StreamingQueryListener):
    """Adds a row to ``table`` for each batch of the query that reports counts.

    A batch that runs again after a failure counts once.  Spark reports a batch after it has
    finished, so the last one may be missing if the driver is lost just then.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table
        self.running = 0
        self.all_reported = threading.Event()
        self.all_reported.set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.running += 1
        self.all_reported.clear()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        done = event.progress
        counts = unreported.get((str(done.id), done.batchId))
        if counts is None:
            return
        dropped = sum(operator.numRowsDroppedByWatermark for operator in done.stateOperators)
        row = (done.batchId, done.timestamp, done.numInputRows, *(counts[s] for s in STATUSES), dropped, done.batchDuration / 1000)
        text = COUNTS_DDL.replace("started timestamp", "started string")
        rows = self.spark.createDataFrame([row], text).withColumn("started", F.col("started").cast("timestamp"))
        write_version(rows, self.table, done.batchId)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self.running -= 1
        if self.running <= 0:
            self.all_reported.set()


@contextmanager
def counting_batches(spark: SparkSession, table: str) -> Iterator[None]:
    """Count the batches of an enrichment that starts and ends inside the ``with`` block."""
    listener = BatchCounts(spark, table)
    spark.streams.addListener(listener)
    listeners.append(listener)
    try:
        yield
    finally:
        listener.all_reported.wait(timeout=60)  # reports come a little after the query has ended
        spark.streams.removeListener(listener)
        listeners.remove(listener)
        if not listeners:
            unreported.clear()


def batch_counts(spark: SparkSession, table: str) -> DataFrame:
    """One row for each batch so far: rows read, orders with each status, rows dropped as late, and its duration."""
    return read_batches(spark, table, COUNTS_DDL)
