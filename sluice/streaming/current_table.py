"""The current record of each key as a table that micro-batches keep up to date.

Each batch adds a table of its changes.  When FANOUT tables of one level are complete they
are merged into one of the next level, so a record is written a few times in all, however
many batches follow, and readers merge a few tables.  The number of a batch alone decides
what is merged, so a batch that runs again after a failure does the same work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.lookup import latest_per_key
from sluice.streaming.versions import versions, write_version

FANOUT = 8


def covering(spark: SparkSession, path: str, start: int, end: int) -> list[str]:
    """The fewest tables that hold the changes of the batches from ``start`` to before ``end``."""
    tables, levels = [], []
    while FANOUT ** len(levels) <= end - start:
        levels.append(versions(spark, f"{path}/level-{len(levels)}"))
    while end > start:
        for level in reversed(range(len(levels))):
            span = FANOUT**level
            if end % span == 0 and end - span >= start and end - 1 in levels[level]:
                break
        else:
            raise FileNotFoundError(f"the changes of batch {end - 1} are missing under {path}")
        tables.append(levels[level][end - 1])
        end -= span
    return tables


def add_changes(changes: DataFrame, path: str, batch: int, key: str = "id") -> None:
    """Add the changelog rows of one batch; batches count from 0 without gaps."""
    spark = changes.sparkSession
    write_version(latest_per_key(changes, key), f"{path}/level-0", batch)
    level = 1
    while (batch + 1) % FANOUT**level == 0:
        merged = read_tables(spark, covering(spark, path, batch + 1 - FANOUT**level, batch + 1), key)
        write_version(merged, f"{path}/level-{level}", batch)
        level += 1


def read_tables(spark: SparkSession, tables: list[str], key: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(*tables), key)


def read_current(spark: SparkSession, path: str, before: int | None = None, key: str = "id") -> DataFrame | None:
    """The current table after all batches, or after those before ``before``; None if there are none."""
    end = max(versions(spark, f"{path}/level-0"), default=-1) + 1 if before is None else before
    return read_tables(spark, covering(spark, path, 0, end), key) if end else None


def read_changes(spark: SparkSession, path: str, before: int) -> DataFrame:
    """The rows that each batch before ``before`` added, one for each key it changed, with its number as ``batch``."""
    tables = [table for batch, table in versions(spark, f"{path}/level-0").items() if batch < before]
    rows = spark.read.option("basePath", f"{path}/level-0").parquet(*tables)
    return rows.withColumn("batch", F.split("v", "-")[0].cast("long")).drop("v")
