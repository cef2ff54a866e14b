import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sluice.llm.exact_dedup import PerfectHash, exact_groups

from .conftest import rows_of


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = Counter()
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out[doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).digest()] += 1
    return out


def collected(found):
    return Counter(
        (r.doc.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest))
        for r in found.select("doc", "keep_id", "group_size", "kept", "digest").collect()
    )


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_matches_brute_force(made_up, batches):
    assert collected(exact_groups(made_up, batches)) == expected(rows_of(made_up))


def test_small_groups_beside_a_large_one(spark):
    rows = [(i, "copy" if i % 3 else f"text {i // 2}") for i in range(6000)] + [(9000, "z" * 2_000_000), (9001, "z" * 2_000_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert collected(exact_groups(table)) == expected(rows)


def test_empty_table(made_up):
    assert exact_groups(made_up.limit(0)).count() == 0


def test_every_digest_has_a_slot_of_its_own():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype("<u8")
    known, other = words[:4000], words[4000:]
    function = PerfectHash.build(known)
    assert sorted(function.slots(known)) == list(range(4000))
    assert function.slots(other).max() < 4000
    assert len(PerfectHash.build(known[:0]).slots(other)) == 1000
