"""How the sources of a language differ in their words.

Each partition folds whole documents into stripes: a hash table from a term to its document
frequency and its count in every source.  Full tables are spilled as rows.  Spark brings
the stripes of a term together in sorted order, where they are merged one after the other,
so the most frequent word needs no more memory than any other.  Merged stripes give the
divergences directly.

All arithmetic is on whole numbers.  A term has the share ``1 + SCALE * (count + 1) // (n +
terms)`` of its source; a source's share ``p`` diverges from another share ``q`` by
``(p - q)**2 // q``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir

#: Lower-cased words in UTF-8: letters and everything outside ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Numbers in a partition's table at which it is spilled: some 100 MB.
STRIPE_CELLS = 400_000
#: Numbers that are compared at once.
BLOCK_CELLS = 1 << 20

STRIPES = "lang string, term string, documents long, sources array<string>, counts array<long>"
STRIPE_SCHEMA = pa.schema([
    ("lang", pa.string()), ("term", pa.string()), ("documents", pa.int64()),
    ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
])


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    if len(text) < 1 << 20:
        return Counter(TERM.findall(text.lower()))
    return Counter(found[0] for found in TERM.finditer(text.lower()))  # no list of all words of a very long text


def stripe_batch(langs, terms, documents, sizes, sources, counts) -> pa.RecordBatch:
    """Stripes as rows; those of all terms in one list, ``sizes`` long each."""
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.record_batch([
        pa.array(langs, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(documents, pa.int64()),
        pa.ListArray.from_arrays(ends, pa.array(sources, pa.string())), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
    ], schema=STRIPE_SCHEMA)


def spilled(stripes: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    """The stripes of all languages as rows, in batches."""
    for lang, table in stripes.items():
        items = iter(table.items())
        while part := list(islice(items, 20_000)):
            terms, found = zip(*part)
            documents = [stripe.pop(None) for stripe in found]
            yield stripe_batch(
                [lang] * len(part), terms, documents, [len(stripe) for stripe in found],
                list(chain.from_iterable(found)), list(chain.from_iterable(stripe.values() for stripe in found)),
            )


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of a partition's documents.

    A stripe counts the term by source, and the documents that have it under None.  The
    empty term counts the documents of each source.
    """
    stripes: dict[str, dict[bytes, dict]] = defaultdict(dict)
    cells = 0
    for batch in batches:
        langs, sources, texts = (batch[name].to_pylist() for name in ("lang", "source", "text"))
        for lang, source, text in zip(langs, sources, texts, strict=True):
            table, counts = stripes[lang], term_counts(text)
            counts[b""] = 1
            for term, n in counts.items():
                stripe = table.get(term)
                if stripe is None:
                    table[term] = {None: 1, source: n}
                    cells += 2
                else:
                    stripe[None] += 1
                    if source in stripe:
                        stripe[source] += n
                    else:
                        stripe[source] = n
                        cells += 1
            if cells > STRIPE_CELLS:
                yield from spilled(stripes)
                stripes.clear()
                cells = 0
    yield from spilled(stripes)


def new_terms(rows: pa.RecordBatch) -> np.ndarray:
    """Where the sorted ``rows`` go on to another term."""
    new = np.ones(rows.num_rows, bool)
    for name in ("lang", "term"):
        values = rows[name]
        new[1:] &= pc.equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    new[1:] = ~new[1:]
    return new


def merged(rows: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """One stripe for each term of the sorted ``rows`` that has ``least`` documents or is empty."""
    new = new_terms(rows)
    starts, term = np.flatnonzero(new), np.cumsum(new) - 1
    documents = np.add.reduceat(rows["documents"].to_numpy(), starts)
    first = rows.take(pa.array(starts))
    kept = (documents >= least) | pc.equal(first["term"], "").to_numpy(zero_copy_only=False)
    found = rows.filter(pa.array(kept[term]))
    owner = np.repeat(term[kept[term]], pc.list_value_length(found["sources"]).to_numpy())
    cells = pa.table([owner, found["sources"].flatten(), found["counts"].flatten()], ["term", "source", "n"])
    sums = cells.group_by(["term", "source"], use_threads=False).aggregate([("n", "sum")]).sort_by("term")
    sizes = np.bincount(sums["term"].to_numpy(), minlength=len(starts))[kept]
    first = first.filter(pa.array(kept))
    return stripe_batch(
        first["lang"], first["term"].cast(pa.binary()), documents[kept], sizes, sums["source"].combine_chunks(), sums["n_sum"].combine_chunks()
    )


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One stripe for each frequent term of a partition whose rows are sorted by term."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        # More rows of the last term may follow, so it waits as a single stripe.
        end = int(np.flatnonzero(new_terms(batch))[-1])
        if end:
            yield merged(batch[:end], MIN_DOCUMENTS)
        last = merged(batch[end:], 0)
    if last:
        yield merged(last, MIN_DOCUMENTS)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + SCALE * (counts + 1) // totals``, three digits at a time so that no product overflows."""
    share, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def divergences(groups: dict[str, tuple[list[str], np.ndarray, int]]):
    """A function that turns merged stripes into ``(lang, source, part, item, value)``.

    ``groups`` has the sources of each language, the sizes of their vocabularies' counts with
    one more for each term, and that size for the whole language.
    """
    schema = pa.schema([(name, pa.string()) for name in ("lang", "source", "part", "item")] + [("value", pa.int64())])

    def rows(lang, sources, part, items, values) -> pa.RecordBatch:
        n = len(values)
        return pa.record_batch([
            pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array([part] * n, pa.string()),
            pa.array(items, pa.string()), pa.array(values, pa.int64()),
        ], schema=schema)

    def of_language(lang: str, stripes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, totals, total = groups[lang]
        step = max(1, BLOCK_CELLS // len(names))
        for start in range(0, stripes.num_rows, step):
            block = stripes[start : start + step]
            n = np.zeros((block.num_rows, len(names)), np.int64)
            term = np.repeat(np.arange(block.num_rows), pc.list_value_length(block["sources"]).to_numpy())
            source = pc.index_in(block["sources"].flatten(), pa.array(names, pa.string())).to_numpy()
            n[term, source] = block["counts"].flatten().to_numpy()
            p = shares(n, totals)
            for i, name in enumerate(names):
                apart = ((p[:, [i]] - p) ** 2 // p).sum(axis=0)
                yield rows(lang, [name] * (len(names) - 1), "pair", names[:i] + names[i + 1 :], np.delete(apart, i))
            q = shares(n.sum(axis=1), total)[:, None]
            at, source = np.nonzero((n > 0) & (p > q))
            value = ((p - q) ** 2 // q)[at, source]
            yield rows(lang, pa.array(names, pa.string()).take(pa.array(source)), "term", block["term"].take(pa.array(at)), value)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                yield from of_language(lang, batch.filter(pc.equal(batch["lang"], lang)))

    return emit


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the word counts of all sources of each language.

    Returns ``(lang, source, part, item, value, rank)``.  In part ``pair``, ``item`` is
    another source of the language and ``value`` the divergence from it, summed over the
    language's terms.  In part ``term``, ``item`` is one of the ``top_terms`` terms that mark
    the source most against the whole language.  Ranks go by value, then by item.

    A language's terms are those in at least three of its documents; repeated rows count as
    documents of their own.  A null text, lang or source counts as empty.  A language without
    terms has only pairs, with value 0.

    There is a row for every two sources of a language, so the result is far larger than the
    list of sources with their totals, which the driver reads and sends to every task.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source")),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    stripes = (
        texts.mapInArrow(fold, STRIPES).repartition("lang", "term").sortWithinPartitions("lang", "term")
        .mapInArrow(merge, STRIPES).checkpoint()
    )
    terms = stripes.where("term != ''")
    counted = stripes.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("c")).groupBy(
        "lang", F.col("c.sources").alias("source")
    ).agg(F.sum(F.when(F.col("term") != "", F.col("c.counts")).otherwise(0)).alias("n"))
    sizes = {row.lang: row.n for row in terms.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    groups: dict[str, tuple] = {}
    for lang, rows in groupby(sorted(map(tuple, counted.collect())), itemgetter(0)):
        _, names, n = zip(*rows)
        size = sizes.get(lang, 0)
        groups[lang] = (list(names), np.array(n, np.int64) + size, sum(n) + size)
    sources = counted.select("lang", "source")
    pairs = sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")
    )
    found = terms.mapInArrow(divergences(groups), "lang string, source string, part string, item string, value long")
    of_pairs = found.where("part = 'pair'").union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return of_pairs.withColumn("rank", rank).union(
        found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    )
