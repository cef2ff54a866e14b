import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import source_divergence as sd

WORDS = "the The of ähre été naïve x zz 漢字 word other more some".split()


def expected(rows, top):
    """All divergences in whole numbers of any size."""
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(found):
            size = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (found[t] + 1) // size for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {s: shares(found) for s, found in sources.items()}
        for s, p in share.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in share.items() if o != s]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(4)
    rows = []
    for _ in range(300):
        text = draw.choice([" ", "\n", "3", "-"]).join(draw.choices(WORDS, weights=range(1, len(WORDS) + 1), k=draw.randint(0, 40)))
        rows.append((draw.choice(["en", "de"]), draw.choice("aaaabc"), text))
    rows += [("xx", "a", "rare"), ("xx", "b", "words"), (None, None, None), (None, "a", "the the the"), ("en", None, "the")]
    return rows + rows[:5] + [("de", "long", "Wörter und Zahlen 12 " * 60_000)] * 3


@pytest.mark.parametrize(("cells", "top"), [(None, 200), (20, 3)])
def test_matches_brute_force(spark, corpus, monkeypatch, cells, top):
    table = spark.createDataFrame(corpus, "lang string, source string, text string").repartition(6)
    if cells:
        monkeypatch.setattr(sd, "BLOCK_CELLS", cells)
    out = sd.source_divergence(table, top).select("lang", "source", "part", "item", "value", "rank")
    assert Counter(map(tuple, out.collect())) == expected(corpus, top)


def test_spilled_stripes_are_merged(monkeypatch):
    texts = [("en", "a", b"one two two"), ("en", "b", b"one"), ("en", "a", b"one three")]
    batch = pa.record_batch([pa.array(c) for c in zip(*texts)], names=["lang", "source", "text"])
    monkeypatch.setattr(sd, "STRIPE_CELLS", 2)
    spilled = pa.Table.from_batches(sd.fold(iter([batch])))
    assert spilled["term"].to_pylist().count("one") == 3
    ordered = spilled.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    for rows_at_once in (1, 2, 100):
        merged = pa.Table.from_batches(sd.merge(iter(ordered.to_batches(max_chunksize=rows_at_once))))
        rows = {r["term"]: dict(zip(r["sources"], r["counts"])) for r in merged.to_pylist()}
        assert rows == {"": {"a": 2, "b": 1}, "one": {"a": 2, "b": 1}}


def test_shares_of_huge_counts_are_exact():
    counts, total = [0, 12345678901234, 999999999999999], 1_234_567_890_123_456
    got = sd.shares(np.array(counts), np.int64(total))
    assert got.tolist() == [1 + 1_000_000_000 * (n + 1) // total for n in counts]


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
