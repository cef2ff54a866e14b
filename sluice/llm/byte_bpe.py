"""Byte-level BPE encoding in overlapping chunks, and decoding.

Texts up to ``chunk`` characters are encoded where they are.  A longer text is cut into
chunks that overlap, so that one huge document is many tasks.  Each chunk is split into
pre-tokens on its own.  It may begin in the middle of one, but its boundaries soon agree
with those of the chunk before it, and from the first shared boundary on they are the
boundaries of the whole text.  There the chunks are stitched, and the pieces between
stitches are encoded in parallel.
"""

from __future__ import annotations

import base64
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from sluice.llm.text import identified

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: A pattern that takes a whole text as one pre-token.
WHOLE = r"(?s).+"
#: Runs of white space that are encoded apart, as PATTERN exhausts the stack on very long ones.
LONG_SPACE = regex.compile(r"\s{1000,}")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's bytes: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def read_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at ``path``, read on the driver and sent to the executors (about 1 MB)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def packed_ids(text: str, ranks: bytes) -> bytes:
    """The token ids of ``text`` as little-endian unsigned 32-bit numbers."""
    parts, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last character belongs to the word that follows
        parts += [(PATTERN, text[done : run.start()]), (WHOLE, text[run.start() : end])]
        done = end
    parts.append((PATTERN, text[done:]))
    ids = (encoding(ranks, pattern).encode_to_numpy(part, disallowed_special=()) for pattern, part in parts)
    return b"".join(i.astype("<u4").tobytes() for i in ids)


def encoder(ranks: Broadcast):
    """A column function from texts to token ids, packed as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([packed_ids(t.as_py() or "", ranks.value) for t in texts], pa.binary())

    return encode


def decoder(ranks: Broadcast):
    """A column function from packed token ids to the bytes they stand for."""

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        own = encoding(ranks.value)
        return pa.array([own.decode_bytes(memoryview(i.as_py() or b"").cast("I").tolist()) for i in ids], pa.binary())

    return decode


def cut_points(text: str, pattern: str = PATTERN) -> list[int]:
    """Pre-token boundaries inside ``text`` that follow a character other than white space.

    What precedes such a boundary does not depend on what follows it, so the text can
    be encoded apart on either side.  With characters newer than Unicode 15, which
    libraries class differently, only boundaries before a space or line feed count.
    """
    ends = (m.end() for m in regex.finditer(pattern, text))
    points = [end for end in ends if end < len(text) and not text[end - 1].isspace()]
    if any(unicodedata.category(char) == "Cn" for char in set(text)):
        return [point for point in points if text[point] in " \n"]
    return points


def chunks_of(chunk: int, overlap: int):
    """A column function that cuts texts every ``chunk`` characters and adds ``overlap`` more to each part."""

    @F.arrow_udf(ArrayType(StringType()))
    def cut(texts: pa.Array) -> pa.Array:
        whole = (t.as_py() for t in texts)
        return pa.array([[t[i : i + chunk + overlap] for i in range(0, len(t), chunk)] for t in whole], pa.list_(pa.string()))

    return cut


def boundaries(chunk: int, overlap: int):
    """A column function to the cut points in a chunk's first ``overlap`` characters and in the next chunk's."""

    @F.arrow_udf(StructType([StructField("head", ArrayType(IntegerType())), StructField("tail", ArrayType(IntegerType()))]))
    def find(texts: pa.Array) -> pa.Array:
        points = [cut_points(t.as_py()) for t in texts]
        head = [[p for p in own if p < overlap] for own in points]
        tail = [[p - chunk for p in own if p >= chunk] for own in points]
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(head, kind), pa.array(tail, kind)], names=["head", "tail"])

    return find


def encode_long(texts: DataFrame, ranks: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """``(id, copy, ids)`` of ``(id, copy, text)``, each text encoded by many tasks."""
    cut = texts.distinct().select("id", "copy", F.posexplode(chunks_of(chunk, overlap)("text")).alias("seq", "part"))
    found = cut.repartition("id", "copy", "seq").withColumn("b", boundaries(chunk, overlap)("part"))
    order = Window.partitionBy("id", "copy").orderBy("seq")
    shared = F.array_min(F.array_intersect(F.lag("b.tail").over(order), F.col("b.head")))
    # From a chunk that shares no boundary with the one before, the rest of the text is one piece.
    sure = F.min((F.col("shared").isNotNull() | (F.col("seq") == 0)).cast("int")).over(order)
    start = F.when(F.col("seq") == 0, 0).otherwise(F.when(F.col("sure") == 1, F.col("shared")))
    following = F.lead("start").over(order)
    begin, end = F.coalesce("start", F.lit(0)), F.lit(chunk) + F.coalesce("following", F.lit(0))
    pieces = (
        found.withColumn("shared", shared).withColumn("sure", sure).withColumn("start", start)
        .withColumn("following", following)
        .withColumn("piece", F.count("start").over(order))
        .select("id", "copy", "piece", "seq", F.substring("part", begin + 1, end - begin).alias("part"))
        .groupBy("id", "copy", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "part"))).alias("parts"))
        .select("id", "copy", "piece", encoder(ranks)(F.array_join("parts.part", "")).alias("ids"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("piece", F.hex("ids").alias("ids"))))
    return pieces.groupBy("id", "copy").agg(F.unhex(F.array_join(in_order["ids"], "")).alias("ids"))


def encode_texts(docs: DataFrame, ranks: Broadcast, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(doc, ids)``: the token ids of whole texts, packed as little-endian unsigned 32-bit numbers.

    The ids are those of the whole text encoded at once, special tokens read as ordinary
    text.  A null or empty text has no ids.  Repeated rows get equal ids.
    """
    known = identified(docs)
    short = F.char_length("text") <= chunk
    longer = known.where(~short)
    long_ids = encode_long(longer.select("id", "copy", "text"), ranks, chunk, overlap)
    return known.where(short).select("doc", encoder(ranks)("text").alias("ids")).unionByName(
        longer.select("doc", "id", "copy").join(long_ids, ["id", "copy"]).select("doc", "ids")
    )
