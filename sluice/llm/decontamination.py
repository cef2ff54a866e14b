"""Find benchmark passages in documents by a prefix-filtered set join.

A window is ``size`` consecutive words of a benchmark item.  It occurs in a document
only if all its shingles do, so one necessary shingle is enough to find it: the one
that is rarest in the documents.  The join on that shingle gives the place where the
window would start; places that do not fit the document's length are dropped, and the
words at the others are compared with the window's.

Everything is DataFrame functions, so the texts stay in the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.evaluation import with_evaluated
from sluice.llm.text import identified, words
from sluice.session import ensure_checkpoint_dir

SIZE = 13
SHINGLE = 5
#: Benchmark shingles, or windows, that are sent to every executor at once: about 100 MB.
#: More shingles are looked for in several passes over the documents.
BROADCAST_ROWS = 500_000


def shingled(tokens: str, length: Column | int) -> Column:
    """Hashes of all runs of ``length`` words in the array column ``tokens``."""
    length = F.lit(length) if isinstance(length, int) else length
    starts = F.sequence(F.lit(1), F.size(tokens) - length + 1)
    return F.when(F.size(tokens) >= length, F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, length))))


def item_windows(items: DataFrame, size: int = SIZE) -> DataFrame:
    """``(window, k, items)``: each word array to look for, the words in a shingle of it, and the items that have it.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    tokens = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    found = tokens.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
    return found.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).select(
        "window", F.least(F.size("window"), F.lit(SHINGLE)).alias("k"), "items"
    )


def candidates(places: DataFrame, windows: DataFrame, parts: DataFrame) -> DataFrame:
    """Where windows may start: ``(id, copy, found)``, an array of ``(start, size, phrase, items)``."""
    common = places.groupBy("k", "shingle").agg(F.count("*").alias("n"))
    rarest = (
        parts.join(common, ["k", "shingle"], "left")
        .groupBy("window", "k")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
        .where("rarest.n > 0")  # else one of its shingles is nowhere
        .join(windows, ["window", "k"])
        .select(
            "k", "rarest.shingle", "rarest.offset", F.size("window").alias("size"), F.array_join("window", " ").alias("phrase"), "items"
        )
    )
    if windows.count() <= BROADCAST_ROWS:
        rarest = F.broadcast(rarest)
    start = F.col("pos") - F.col("offset")
    return (
        places.join(rarest, ["k", "shingle"])
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .groupBy("id", "copy")
        .agg(F.collect_list(F.struct(start.alias("start"), "size", "phrase", "items")).alias("found"))
    )


def contaminated_words(docs: DataFrame, items: DataFrame, size: int = SIZE) -> DataFrame:
    """Words of ``docs`` that lie in a window of ``items``.

    Returns ``(doc, n_words, hits, items)``: the number of words, the distinct positions
    (from 0) of words inside any occurrence of a window, and the distinct ids, as sorted
    strings, of the items with an occurring window.  A null or empty text has no words.
    Windows of items without an id are hit but not listed.  Repeated rows get equal results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = identified(docs)
    windows = item_windows(items, size).checkpoint()
    parts = windows.select("window", "k", F.posexplode(shingled("window", F.col("k"))).alias("offset", "shingle"))
    wanted = parts.select("k", "shingle").distinct().checkpoint()

    # A pass over the texts keeps the places of the shingles that any window has, so no
    # others are ever shuffled.
    tokens = known.select("id", "copy", words(F.col("text")).alias("w"))
    numbers = dict(wanted.groupBy("k").count().collect()) or {SHINGLE: 0}  # at most SHINGLE rows
    places = []
    for k, n in numbers.items():
        shingles = tokens.select("id", "copy", F.size("w").alias("n_words"), F.posexplode(shingled("w", k)).alias("pos", "shingle"))
        passes = n // BROADCAST_ROWS + 1
        for i in range(passes):
            part = wanted.where((F.col("k") == k) & (F.pmod("shingle", F.lit(passes)) == i))
            places.append(shingles.join(F.broadcast(part), "shingle"))
    places = reduce(DataFrame.unionByName, places).distinct().checkpoint()

    def matches(c: Column) -> Column:
        return F.array_join(F.slice("w", c["start"] + 1, c["size"]), " ") == c["phrase"]

    def covered(c: Column) -> Column:
        return F.sequence(c["start"], c["start"] + c["size"] - 1)

    joined = known.join(candidates(places, windows, parts), ["id", "copy"], "left")
    found = F.filter(F.coalesce("found", F.array()), matches)
    return (
        with_evaluated(joined.select("doc", "text", "found"), {"w": words(F.col("text"))})
        .select("doc", F.size("w").cast("long").alias("n_words"), found.alias("found"))
        .select(
            "doc", "n_words",
            F.array_distinct(F.flatten(F.transform("found", covered))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"),
        )
    )
