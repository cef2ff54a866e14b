"""The as-of lookup of the facts of a micro-batch, and what a query remembers beside its checkpoint.

A fact gets the record of its key that was current when it arrived: among the records that
earlier batches have stored and those that came with it.  Facts and records of a key are
shuffled together and passed once in arrival order, in the JVM.

The facts of a key that is named as hot are split over ``salts`` groups, by a hash of the
message id, and each of its records is copied to all groups.  All other keys have one group.
Facts without a key are spread likewise and find nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 8


@dataclass(frozen=True)
class HotKeys:
    """The users and items whose facts are split over ``salts`` groups."""

    users: tuple[int, ...] = ()
    items: tuple[int, ...] = ()
    salts: int = DEFAULT_SALTS

    def keep_with(self, spark: SparkSession, checkpoint: str) -> None:
        """Write these settings beside a new checkpoint, or refuse to differ from an old one's.

        Like its start position, they are fixed for as long as a query has its checkpoint.
        """
        stored = remembered(spark, f"{checkpoint.rstrip('/')}.hot-keys", repr(self))
        if stored != repr(self):
            raise ValueError(f"{checkpoint} was written with {stored}; it can't go on with {self}")


def remembered(spark: SparkSession, file: str, value: str) -> str:
    """What ``file`` holds; if there is no such file, ``value`` is written to it first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path):
        return spark.read.text(path.toString()).first()[0]
    out = files.create(path)
    out.write(bytearray(value, "utf-8"))
    out.close()
    return value


def frequent_keys(facts: DataFrame, key: str, share: float = 0.02) -> tuple[int, ...]:
    """The keys that at least ``share`` of a table's rows have: at most 1 / ``share`` of them."""
    least = facts.count() * share
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).count()
    return tuple(sorted(row[0] for row in counts.where(F.col("count") >= least).select(key).collect()))


_ROW, _KEY, _GROUP, _TIME, _SIDE, _MESSAGE, _RECORD, _FOUND = (
    f"__sl_{name}" for name in ("row", "key", "group", "time", "side", "message", "record", "found")
)


def stream_lookup(
    facts: DataFrame, records: DataFrame, *, fact_key: str, fields: Sequence[str], name: str,
    hot_keys: Sequence[int] = (), salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """``facts`` plus ``name``, the struct of ``fields`` of the record current when each fact
    arrived, and ``name_msg_id``, the record's message id (NULL if none).

    Both inputs need ``publish_time`` and ``msg_id``, their arrival order.  A record arriving
    at the same instant as a fact counts as earlier.
    """
    key, time, message = F.col(fact_key), F.col("publish_time"), F.col("msg_id")
    one_group = key.isNotNull() & ~key.isin(*hot_keys)
    copies = F.sequence(F.lit(0), F.when(F.col("id").isin(*hot_keys), salts - 1).otherwise(0))
    found = F.struct(F.struct(*fields).alias("record"), message)
    probes = facts.select(
        F.struct("*").alias(_ROW), key.alias(_KEY),
        F.when(one_group, 0).otherwise(F.pmod(F.xxhash64("msg_id"), F.lit(salts))).cast("int").alias(_GROUP),
        time.alias(_TIME), F.lit(1).alias(_SIDE), message.alias(_MESSAGE),
    )
    held = records.where(F.col("id").isNotNull()).select(
        F.col("id").alias(_KEY), F.explode(copies).alias(_GROUP),
        time.alias(_TIME), F.lit(0).alias(_SIDE), message.alias(_MESSAGE), found.alias(_RECORD),
    )
    # Plain columns, as each comparison of structs unpacks both.
    so_far = Window.partitionBy(_KEY, _GROUP).orderBy(_TIME, _SIDE, _MESSAGE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked = probes.unionByName(held, allowMissingColumns=True).withColumn(_FOUND, F.last(_RECORD, ignorenulls=True).over(so_far))
    return looked.where(F.col(_SIDE) == 1).select(
        f"{_ROW}.*", F.col(f"{_FOUND}.record").alias(name), F.col(f"{_FOUND}.msg_id").alias(f"{name}_msg_id")
    )
