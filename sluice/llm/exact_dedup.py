"""Exact duplicates, found with a minimal perfect hash over the digests of earlier texts.

A minimal perfect hash gives each known digest a slot of its own, without gaps, in a few
bits a digest.  The slot holds the whole digest and the row that stays for it.  Any other
digest also hashes to some slot, or to none, so a lookup compares all 32 bytes.

The table passes in batches from the largest ``doc_id`` down.  The digests of a batch are
looked up in what is known of the batches before it: those found are copies of a row with a
larger id.  The others are grouped among themselves and become known.

Digests are spread evenly over buckets, each with a hash function of its own that a single
task builds and reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import FIRST_ID
from sluice.session import scratch_path

#: Digests in a bucket on average.
BUCKET = 100_000
#: Positions for each digest that a level of the hash function has.
SPACE = 2
#: Of all rows, the share in one group from which the group's result is sent to every task.
LARGE_GROUP = 0.001


def digest_words(digests: pa.Array) -> np.ndarray:
    """32-byte digests as four 64-bit numbers each."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """A position below ``size`` for each digest, different on every level."""
    mixed = words[:, level % 4] ^ (words[:, (level + 1) % 4] * np.uint64(2 * level + 1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Levels of bits: a digest belongs to the first level where it alone took its position.

    Its slot is the number of set bits before that position, over all levels.
    """

    levels: list[np.ndarray]

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        """The hash function of distinct digests."""
        levels = []
        while len(words):
            size = SPACE * len(words) + 1
            at = positions(words, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            words = words[~alone[at]]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for some digests that the function wasn't built for."""
        found = np.full(len(words), -1)
        rest, before = np.arange(len(words)), 0
        for level, bits in enumerate(self.levels):
            at = positions(words[rest], level, len(bits))
            hit = bits[at]
            ranks = np.cumsum(bits)
            found[rest[hit]] = before + ranks[at[hit]] - 1
            before += int(ranks[-1])
            rest = rest[~hit]
        return found


INDEX = pa.schema([("bucket", pa.int64()), ("levels", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("digests", pa.binary()), ("keep", pa.binary())])
INDEX_DDL = "bucket long, levels array<binary>, sizes array<long>, digests binary, keep binary"


def build_index(known: pa.Table) -> pa.Table:
    """The hash function and the slots of one bucket ``(bucket, digest, keep)``, as one row."""
    words = digest_words(known["digest"].combine_chunks())
    function = PerfectHash.build(words)
    slots = function.slots(words)
    digests, keep = np.empty_like(words), np.empty(len(words), np.int64)
    digests[slots], keep[slots] = words, known["keep"].to_numpy()
    return pa.table([
        known["bucket"][:1].combine_chunks(), pa.array([[np.packbits(bits).tobytes() for bits in function.levels]], INDEX.field("levels").type),
        pa.array([[len(bits) for bits in function.levels]], INDEX.field("sizes").type),
        pa.array([digests.tobytes()], pa.binary()), pa.array([keep.tobytes()], pa.binary()),
    ], schema=INDEX)


def look_up(batch: pa.Table, index: pa.Table) -> pa.Table:
    """``batch`` with the kept row that the index has for each digest, null where it has none."""
    keep = np.zeros(len(batch), np.int64)
    member = np.zeros(len(batch), bool)
    if len(batch) and len(index):
        words = digest_words(batch["digest"].combine_chunks())
        for row in index.to_pylist():
            bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(row["levels"], row["sizes"])]
            slots = PerfectHash(bits).slots(words)
            same = (slots >= 0) & (np.frombuffer(row["digests"], "<u8").reshape(-1, 4)[slots] == words).all(axis=1)
            keep[same] = np.frombuffer(row["keep"], np.int64)[slots[same]]
            member |= same
    return batch.append_column("known", pa.array(keep, mask=~member))


def digest_groups(rows: DataFrame, batches: int, folder: str) -> DataFrame:
    """``(digest, keep, n)``: the largest id of each distinct digest of ``rows (id, digest)``, and the number of its rows."""
    spark = rows.sparkSession
    buckets = rows.count() // BUCKET + 1
    shares = [i / batches for i in range(1, batches)]
    cuts = rows.agg(F.percentile_approx("id", shares, 1000)).first()[0] if shares else None
    batch = reduce(lambda n, cut: n - (F.col("id") > cut).cast("int"), cuts or [], F.lit(batches - 1))
    rows.groupBy(batch.alias("batch"), F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "digest").agg(
        F.max("id").alias("keep"), F.count("*").alias("n")
    ).write.partitionBy("batch").parquet(f"{folder}/grouped")
    schema = "bucket long, digest binary, keep long, n long, batch int"
    grouped = spark.read.schema(schema).parquet(f"{folder}/grouped")
    looked_up = f"{folder}/found"
    for i in range(batches):
        part = grouped.where(F.col("batch") == i).drop("batch")
        if i:
            index = spark.read.parquet(*(f"{folder}/index-{k}" for k in range(i)))
            part = part.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
                look_up, "bucket long, digest binary, keep long, n long, known long"
            )
        else:
            part = part.withColumn("known", F.lit(None).cast("long"))
        part.write.parquet(f"{looked_up}/{i}")
        if i < batches - 1:
            new = spark.read.parquet(f"{looked_up}/{i}").where("known IS NULL").select("bucket", "digest", "keep")
            new.groupBy("bucket").applyInArrow(build_index, INDEX_DDL).write.parquet(f"{folder}/index-{i}")
    found = spark.read.parquet(*(f"{looked_up}/{i}" for i in range(batches)))
    return found.groupBy("digest").agg(F.max(F.coalesce("known", "keep")).alias("keep"), F.sum("n").alias("n"))


def exact_groups(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Group documents with identical texts; of each group the one with the largest ``doc_id`` stays.

    Returns ``(doc, digest, keep_id, group_size, kept)``: the text's SHA-256, the ``doc_id``
    that stays, the number of rows in the group and whether this row stays.  A null text
    counts as empty.  Rows without a ``doc_id`` come before all others.  Rows that repeat a
    ``doc_id`` and its text are one document: they count one by one, and stay or go together.
    """
    folder = scratch_path(docs.sparkSession, "exact-dedup")
    text = F.coalesce("text", F.lit(""))
    known = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    groups = digest_groups(known.select("id", "digest"), batches, folder).where("n > 1")
    groups.write.parquet(f"{folder}/groups")
    groups = docs.sparkSession.read.parquet(f"{folder}/groups")
    # At most 1 / LARGE_GROUP groups are large.  Their rows are answered without a shuffle
    # and then go anywhere, so no task gets all rows of a text.
    least = docs.count() * LARGE_GROUP
    large = groups.where(F.col("n") >= least).select("digest", F.struct("keep", "n").alias("large"))
    others = groups.where(F.col("n") < least).select(F.col("digest").alias("key"), F.struct("keep", "n").alias("other"))
    key = F.when(F.col("large").isNull(), F.col("digest")).otherwise(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    found = known.join(F.broadcast(large), "digest", "left").withColumn("key", key).join(others, "key", "left")
    keep = F.coalesce("large.keep", "other.keep", "id")
    return found.select(
        "doc", "digest", F.when(keep != FIRST_ID, keep).alias("keep_id"),
        F.coalesce("large.n", "other.n", F.lit(1)).cast("long").alias("group_size"), (F.col("id") == keep).alias("kept"),
    )
