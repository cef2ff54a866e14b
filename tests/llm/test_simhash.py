import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sluice.llm import golay
from sluice.llm.simhash import fuzzy_keys, near_duplicates

from .conftest import rows_of


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return prints, [smallest.get(g) for g in group]


def test_matches_brute_force(spark, made_up):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    rows = rows_of(made_up)
    for base in range(6):  # near copies: long texts with a word or two changed
        text = [draw.choice(words) for _ in range(300)]
        for copy in range(25):
            own = list(text)
            for _ in range(copy % 4):
                own[draw.randrange(300)] = draw.choice(words)
            rows.append((2000 + base * 100 + copy, " ".join(own)))
    prints, groups = plain_groups(rows)
    want = Counter((i, p - (p >> 63 << 64), g) for (i, _), p, g in zip(rows, prints, groups, strict=True))
    assert len(set(prints)) > len(set(groups))  # some groups have different fingerprints
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for crowd in (1000, 2):  # 2: most groups are linked through neighbours
        out = near_duplicates(docs, 3, crowd)
        assert Counter((r.doc.doc_id, r.fingerprint, r.component_id) for r in out.collect()) == want


def test_empty_table(made_up):
    assert near_duplicates(made_up.where(F.lit(False))).count() == 0


def test_any_three_bits_leave_a_shared_key():
    draw = np.random.default_rng(2)
    left = draw.integers(-(1 << 63), (1 << 63) - 1, 3000, endpoint=True)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 4), replace=False)) for _ in left], np.uint64)
    right = left ^ flips.view(np.int64)
    keys = []
    for prints in (left, right):
        at, key = fuzzy_keys(prints)
        keys.append(set(zip(at.tolist(), key.tolist(), strict=True)))
    shared = {at for at, _ in keys[0] & keys[1]}
    assert shared == set(range(len(left)))


def test_golay_code_is_perfect():
    words = np.arange(1 << 23)
    index = golay.nearest(words)
    assert (np.bincount(index) == 1 << 11).all()
    at, near = golay.near(words[:5000])
    assert set(np.bincount(at)) == {1, 6}
    assert (near[np.unique(at, return_index=True)[1]] == index[:5000]).all()
