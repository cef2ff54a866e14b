"""Shards of near-equal bytes by sampled splitters.

Records are ordered by the hash of their text, then by id, so copies of a text are
neighbours.  A size-weighted sample of these keys gives the splitters of many small
ranges.  The ranges are measured, and overfull ones are subdivided by a denser sample; as
ids are part of the key, this also splits a text with very many copies.  Running sizes
over the ranges then give each record's place in the whole order, and with it its shard
and slot, without a sort of all records in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.evaluation import with_evaluated
from sluice.llm.text import FIRST_ID
from sluice.session import ensure_checkpoint_dir

SHARDS = 24
#: Bytes that a record takes beside its text.
OVERHEAD = 8


def sort_key(first: Column, second: Column) -> Column:
    """Two 64-bit numbers as text of fixed width."""
    return F.concat(F.lpad(F.hex(first), 16, "0"), F.lpad(F.hex(second), 16, "0"))


def splitters(records: DataFrame, ranges: int, per_range: int = 20) -> list[str]:
    """About ``ranges`` boundaries that cut ``records (key, size)`` into ranges of similar bytes.

    A record is drawn with a chance in proportion to its size, by a hash of its key, so
    that a repeated task draws the same.  The sample has ``ranges * per_range`` keys
    whatever the input; every ``per_range``-th one is a boundary.
    """
    total = records.agg(F.sum("size")).first()[0] or 1
    chance = F.col("size") * (ranges * per_range / total)
    drawn = records.where((F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / F.lit(1 << 40)) < chance)
    ranked = drawn.select("key", F.row_number().over(Window.orderBy("key")).alias("n"))
    return [row.key for row in ranked.where(F.col("n") % per_range == 0).select("key").distinct().orderBy("key").collect()]


def range_of(key: Column, bounds: list[str]) -> Column:
    """How many ``bounds`` are at or below ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.array(*[F.lit(b) for b in bounds])

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        above = F.coalesce(F.get(table, middle) <= key, F.lit(False))
        return F.struct(
            F.when(above, middle + 1).otherwise(state["low"]).alias("low"),
            F.when(above, state["high"]).otherwise(middle).alias("high"),
        )

    start = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))
    steps = F.sequence(F.lit(0), F.lit(len(bounds).bit_length()))
    return F.aggregate(steps, start, halve, lambda s: s["low"])


def range_bounds(records: DataFrame, ranges: int, per_range: int = 20) -> list[str]:
    """Splitters of ``records``; ranges with over twice their share of bytes are subdivided."""
    bounds = splitters(records, ranges, per_range)
    ranged = with_evaluated(records, {"range": range_of(F.col("key"), bounds)})
    sizes = {r.range: r.bytes for r in ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect()}  # a row for each range
    share = sum(sizes.values()) / ranges
    overfull = [n for n, size in sizes.items() if size > 2 * share]
    if not overfull:
        return bounds
    parts = 2 * math.ceil(sum(sizes[n] for n in overfull) / share)
    return sorted({*bounds, *splitters(ranged.where(F.col("range").isin(overfull)), parts, per_range)})


def placed(records: DataFrame, bounds: list[str], shards: int) -> DataFrame:
    """``records (key, size, ...)`` with ``shard`` and ``row``, their number in the whole order."""
    ranged = with_evaluated(records, {"range": range_of(F.col("key"), bounds)})
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total = F.sum("bytes").over(Window.partitionBy())
    ranges = ranges.select(
        "range", total.alias("total"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
    )
    within = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(within) - F.col("size") / 2
    return ranged.join(F.broadcast(ranges), "range").select(
        *[F.col(c) for c in records.columns],
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(within) - 1).alias("row"),
    )


def assign_shards(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place ``records`` with ``doc_id``, ``text_hash`` and ``size`` in shards of near-equal total size.

    Returns ``(doc, shard, slot)``: the input row, its shard from 0 and its place in the
    shard, from 0 without gaps.  Shards differ by about the size of one record.  Copies
    of a text are neighbours, so most groups of copies lie in one shard and larger ones
    in adjacent shards.  Nulls in the three columns count as the smallest id, as a hash
    of 0 and as size 0.  Rows alike in all three share a range, whatever their number.
    An empty table gives an empty result.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    packed = records.select(
        F.struct("*").alias("doc"),
        sort_key(F.coalesce("text_hash", F.lit(0)), F.coalesce("doc_id", F.lit(FIRST_ID))).alias("key"),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
    )
    slim = packed.select("key", "size").checkpoint()
    ranges = max(8 * shards, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = range_bounds(slim, ranges)
    first = placed(slim, bounds, shards).groupBy("shard").agg(F.min("row").alias("first"))
    return placed(packed, bounds, shards).join(F.broadcast(first), "shard").select(
        "doc", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that ``assign_shards`` needs; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("*", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.xxhash64(text).alias("text_hash"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder ``shard=N`` for each shard, with their slots."""
    out = assign_shards(measured(docs), shards).select("doc.*", "shard", "slot").drop("size", "text_hash")
    out.write.partitionBy("shard").parquet(path)
