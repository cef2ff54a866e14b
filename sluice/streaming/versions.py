"""Tables written by micro-batches, one folder for each attempt at a batch.

A batch that runs again after a failure writes a new folder, so nothing is ever
overwritten.  Readers take one complete attempt of each batch; all attempts hold the same
rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_version(rows: DataFrame, table_path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write what micro-batch ``batch_id`` gives to the table at ``table_path``."""
    rows.write.partitionBy(*partition_by).parquet(f"{table_path}/v={batch_id}-{uuid.uuid4().hex[:12]}")


def write_once(rows: DataFrame, table_path: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write what a micro-batch gives as ``batch=<id>``, unless that is there; returns whether it was written.

    The rows are written to a folder that readers pass over, which then gets its name.  So any
    reader of ``table_path`` sees each batch complete and once, and nothing is overwritten.
    """
    spark = rows.sparkSession
    Path = spark._jvm.org.apache.hadoop.fs.Path
    attempt = Path(f"{table_path}/_attempts/{batch_id}-{uuid.uuid4().hex[:12]}")
    final = Path(f"{table_path}/batch={batch_id}")
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(final):
        return False
    rows.write.partitionBy(*partition_by).parquet(attempt.toString())
    if not files.rename(attempt, final):
        raise OSError(f"{attempt} could not be renamed to {final}")
    return True


def versions(spark: SparkSession, table_path: str) -> dict[int, str]:
    """A complete folder (one with a success marker) for each batch of a table."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    path = Path(table_path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for status in files.listStatus(path) if files.exists(path) else []:
        name = status.getPath().getName()
        if name.startswith("v=") and files.exists(Path(status.getPath(), "_SUCCESS")):
            found[int(name[2:].split("-")[0])] = f"{table_path}/{name}"
    return found


def read_versioned(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The newest version of a table that each batch writes whole, or the newest before a batch."""
    found = {b: p for b, p in versions(spark, table_path).items() if before is None or b < before}
    if not found:
        raise FileNotFoundError(f"no complete version under {table_path}")
    return spark.read.parquet(found[max(found)])


def read_batches(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """All rows of a table to which each batch adds.  Without a ``schema``, one batch must have rows."""
    found = versions(spark, table_path)
    if not found:
        raise FileNotFoundError(f"no complete batch under {table_path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", table_path).parquet(*found.values()).drop("v")
