"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A fingerprint is cut into three segments.  If two fingerprints differ in at most three
bits, then by the pigeonhole principle one of these holds:

* two segments are equal;
* one is equal and another differs in exactly one bit;
* each differs in exactly one bit.

A segment that may differ in one bit is decoded to nearby codewords of the Golay code
(``sluice.llm.golay``).  One bit of difference changes the parity, so parity says which
side lists one codeword and which lists all nearby ones.  Each case gives keys of 33 to
43 bits that any two linked fingerprints share; equal keys are joined and verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sluice.llm import golay
from sluice.llm.text import FIRST_ID, identified
from sluice.operators.graph import connected_components
from sluice.session import ensure_checkpoint_dir

MAX_BITS = 3
#: Start and length of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints under one key up to which they are compared pair by pair.
CROWD = 1000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of the shingles of a UTF-8 text, A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), seed=42) for i in range(max(1, len(words) - shingle + 1))),
        np.uint64,
    )
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):  # bounds the memory for very long texts
        part = hashes[block : block + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(shingle: int):
    """A column function from texts to fingerprints, as signed 64-bit numbers."""

    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", shingle) for t in pc.cast(texts, pa.binary()).to_pylist()], pa.int64())

    return of


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position of a fingerprint and one of its keys, for all keys of all ``prints`` (int64)."""
    parts = [(prints >> start) & ((1 << length) - 1) for start, length in SEGMENTS]
    odd = [np.bitwise_count(p) % 2 == 1 for p in parts]
    every = np.arange(len(prints))
    out: list[tuple[np.ndarray, np.ndarray]] = []

    def codewords(at: np.ndarray, segment: int, many: bool) -> tuple[np.ndarray, np.ndarray]:
        """For the fingerprints at ``at``: positions in ``at`` and codeword indices."""
        own = parts[segment][at]
        return golay.near(own) if many else (np.arange(len(at)), golay.nearest(own))

    kind = 0
    for i, j in ((0, 1), (0, 2), (1, 2)):  # both equal
        out.append((every, kind << 56 | parts[i] << 22 | parts[j]))
        kind += 1
    for i in range(3):
        for j in range(3):
            if i != j:  # i equal, j one bit apart
                for many in (False, True):
                    at = every[odd[j] == many]
                    nth, word = codewords(at, j, many)
                    at = at[nth]
                    out.append((at, kind << 56 | parts[i][at] << 12 | word))
                kind += 1
    for many in (False, True):  # each one bit apart: an odd first segment lists many, else the two others do
        at = every[odd[0] == many]
        key = np.full(len(at), kind, np.int64) << 56
        for segment in range(3):
            nth, word = codewords(at, segment, many == (segment == 0))
            at, key = at[nth], key[nth] | word << 12 * segment
        out.append((at, key))
    return np.concatenate([at for at, _ in out]), np.concatenate([key for _, key in out])


@F.arrow_udf(ArrayType(LongType()))
def keys_of(prints: pa.Array) -> pa.Array:
    values = prints.to_numpy(zero_copy_only=False).astype(np.int64)
    at, key = fuzzy_keys(values)
    order = np.argsort(at, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(values)))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(key[order], pa.int64()))


def links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Edges ``(src, dst)`` that connect all distinct ``fp`` within MAX_BITS bits, directly or in steps.

    Up to ``crowd`` fingerprints under one key are compared pair by pair.  Those of
    fuller keys are linked through shared neighbours, in work that grows with their
    number and not with its square.
    """
    keyed = prints.select("fp", F.explode(keys_of("fp")).alias("key"))
    # Most keys have one fingerprint; for those with two the aggregate has the pair.
    shared = keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.min("fp").alias("src"), F.max("fp").alias("dst")
    ).where("n > 1").checkpoint()
    fuller = keyed.join(shared.where("n > 2").select("key", "n"), "key").checkpoint()
    some = fuller.where(F.col("n") <= crowd)
    pairs = some.select("key", F.col("fp").alias("src")).join(
        some.select("key", F.col("fp").alias("dst")), "key"
    ).where("src < dst")
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS
    crowded = fuller.where(F.col("n") > crowd).select("fp").distinct()
    return (
        shared.where("n = 2").select("src", "dst").union(pairs.select("src", "dst")).where(close)
        .union(linked_by_neighbours(crowded))
        .distinct()
    )


def linked_by_neighbours(prints: DataFrame) -> DataFrame:
    """The same kind of edges, without comparing pairs.

    Two fingerprints three bits apart have a 64-bit word one bit from the one and two
    from the other.  Each fingerprint lists the words around it, those with odd parity
    up to two bits away and the others up to one.  All that list a word are within three
    bits of any that is one bit from it, so each is linked to the smallest of those.
    """
    bit = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    one = F.concat(F.array(F.lit(0).cast("long")), bit)
    two = F.flatten(F.transform(bit, lambda a: F.transform(F.filter(bit, lambda b: b > a), lambda b: a.bitwiseOR(b))))
    odd = F.bit_count("fp") % 2 == 1
    around = prints.select("fp", F.explode(F.when(odd, F.concat(one, two)).otherwise(one)).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("word"), (F.bit_count("flip") <= 1).alias("close")
    )
    centre = around.groupBy("word").agg(
        F.min(F.when(F.col("close"), F.col("fp"))).alias("dst"), F.count("*").alias("n")
    ).where("n > 1 AND dst IS NOT NULL")
    return around.join(centre, "word").where("fp != dst").select(F.col("fp").alias("src"), "dst").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits, directly or in steps.

    Returns ``(doc, fingerprint, component_id)``: the fingerprint as a signed 64-bit
    number and the smallest ``doc_id`` of the group.  A text of fewer words than
    ``shingle`` is one shingle; all texts without words, null included, have fingerprint
    0 and are linked like others.  Rows without a ``doc_id`` are grouped but do not name
    a group; one of such rows alone has a null ``component_id``.

    Copies share a fingerprint, and only distinct fingerprints are compared.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = identified(docs)
    prints = known.select("id", "copy", fingerprints(shingle)("text").alias("fp")).checkpoint()
    named_id = F.when(F.col("id") != FIRST_ID, F.col("id"))
    first = prints.groupBy("fp").agg(F.min(named_id).alias("first")).checkpoint()
    edges = links(first.select("fp"), crowd).checkpoint()
    linked = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    groups = connected_components(edges, linked.withColumn("label", F.col("node")))
    named = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    component = named.join(smallest, "label").select("fp", "component_id")
    rows = prints.distinct().join(component, "fp")
    return known.join(rows, ["id", "copy"]).select("doc", F.col("fp").alias("fingerprint"), "component_id")
