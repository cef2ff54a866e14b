import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from sluice.llm.conversation_trie import conversation_trie, turn_strings
from sluice.llm.queries import with_shared_openings

FIRST = -(1 << 63)


def turns_of(rows):
    """The ordered ``(role, text)`` turns of each conversation; a null turn comes first."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[FIRST if conv_id is None else conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


def nodes_of(conversations):
    """All trie nodes, by listing every beginning of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = Counter()
    for start, ids in members.items():
        below = [n for n in members if n[: len(start)] == start]
        children = [n for n in below if len(n) == len(start) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(start))))
        parent = min(members[start[:-1]]) if start else None
        out[min(ids), len(start), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


@pytest.fixture(scope="module")
def chats():
    """Chat turns made up for the test: few different texts, repeated turns, nulls, copies of whole conversations."""
    draw = random.Random(3)
    rows = [
        (c, t, draw.choice(["user", "bot"]) if t else "user", draw.choice(["hi", "", "ñandú", "so?"]) if t else "hello")
        for c in range(60) for t in range(draw.randint(1, 5))
    ]
    rows += [(c, t, "user", "same " * t) for c in range(70_000, 70_030) for t in range(6)]
    rows += [(200_000, t, "user", "same " * t) for t in range(6)]
    return rows + [(None, None, None, None), (7, None, "user", "x"), (7, 0, None, "x"), (7, 0, "user", None), rows[3], (99, 0, "user", "x" * 50_000)]


@pytest.mark.parametrize("capacity", [1, 3, 10, 1000])
def test_matches_brute_force(spark, chats, capacity):
    table = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string").repartition(5)
    out = conversation_trie(turn_strings(table), capacity)
    assert Counter(map(tuple, out.collect())) == nodes_of(turns_of(chats))


def test_deep_copies_burst_at_once(spark):
    rows = [(c, t, "user", str(t)) for c in range(4) for t in range(300)] + [(c, 300, "user", str(c)) for c in range(4)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.depth: r for r in conversation_trie(turn_strings(table), 2).where("conv_id = 0").collect()}
    assert len(out) == 302
    assert (out[300].n_children, out[0].n_leaves, out[301].n_convs) == (4, 4, 1)


def test_conversations_without_turns_end_at_the_root(spark):
    strings = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<id: binary, length: int>>")
    for capacity in (0, 10):
        (root,) = conversation_trie(strings, capacity).collect()
        assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())
    assert conversation_trie(strings.limit(0)).count() == 0


def test_openings_come_from_the_first_of_each_hundred(spark):
    rows = [(c, t, "user", f"{c}-{t}") for c in (0, 1, 2, 3, 104, 205, 200) for t in range(4)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    strings = with_shared_openings(turn_strings(table))
    own = {r.conv_id: r.turns for r in turn_strings(table).collect()}
    for row in strings.collect():
        n = zlib.crc32(str(row.conv_id).encode()) % 6
        assert row.turns == own.get(row.conv_id - row.conv_id % 100, [])[:n] + own[row.conv_id][n:]
