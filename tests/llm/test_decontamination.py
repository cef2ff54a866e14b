import random
import re
from collections import Counter

import pytest

from sluice.llm import decontamination
from sluice.llm.decontamination import contaminated_words

from .conftest import rows_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, size):
    out = Counter()
    for doc_id, text in docs:
        own, hits, found = words(text), set(), set()
        for item_id, passage in items:
            item = words(passage)
            length = min(size, len(item))
            windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if item else set()
            for i in range(len(own) - length + 1):
                if tuple(own[i : i + length]) in windows:
                    hits.update(range(i, i + length))
                    found.add(item_id)
        out[doc_id, len(own), tuple(sorted(hits)), tuple(sorted(str(i) for i in found if i is not None))] += 1
    return out


@pytest.mark.parametrize("rows_at_once", [decontamination.BROADCAST_ROWS, 40])
def test_matches_brute_force(spark, made_up, monkeypatch, rows_at_once):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", rows_at_once)
    draw = random.Random(3)
    rows = rows_of(made_up)
    texts = [t for _, t in rows if t and len(t) > 150]
    items = [(i, draw.choice(texts)[10:140]) for i in range(12)]
    items += [(20, "the lazy dog"), (21, "One"), (22, None), (23, " ,. "), (None, "brown fox jumps over the"), (24, "漢字"), (20, "the lazy dog")]
    items += [(i, items[0][1]) for i in range(30, 40)]  # one passage in many items
    for i in range(6):  # a passage within other words, in other case and punctuation
        rows.append((5000 + i, "Before, " + items[i][1].upper().replace(" ", " - ") + "! after " + items[i][1][:60]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (13, 6):
        out = contaminated_words(docs, bench, size).collect()
        got = Counter((r.doc.doc_id, r.n_words, tuple(sorted(r.hits)), tuple(r["items"])) for r in out)
        assert got == expected(rows, items, size)


def test_empty_tables(spark, made_up):
    bench = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert contaminated_words(made_up.limit(0), bench).count() == 0
    clean = contaminated_words(made_up, bench.limit(0))
    assert clean.count() == made_up.count() and clean.where("size(hits) > 0").count() == 0
