"""A trie over conversations, built as a burst trie.

A conversation is a string of turn ids.  All start in one container at the root.  A
container with too many strings bursts: its head becomes a trie node, and the strings move
on into one container for each next turn id.  What the strings of a burst container have in
common is passed at once, so the rounds count branchings and not turns.  Each remaining
container fits in a task, which sorts its suffixes and sweeps over them once, opening and
closing the nodes below its head.  The nodes above the containers add up what their
containers report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.text import FIRST_ID
from sluice.session import scratch_path

#: Different conversations that one container holds at most.
CAPACITY = 20_000
#: Bytes of a turn id.
ID = 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


def turn_strings(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` of a table of turns ``(conv_id, turn, role, text)``.

    ``turns`` has the ``id`` and the ``length`` in code points of each turn, ordered by
    ``turn`` (null first), role and text.  Turns with the same role and text share an id;
    a null role or text counts as empty.  Turns without a ``conv_id`` form one
    conversation with the smallest 64-bit number.  Repeated rows are repeated turns.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    slim = conversations.select(F.coalesce("conv_id", F.lit(FIRST_ID)).alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    digest = F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)
    turn = F.struct(
        place.alias("place"), F.unhex(F.left(digest, F.lit(2 * ID))).alias("id"), F.char_length("text").alias("length")
    )
    turns = F.array_sort(F.collect_list("turn"))
    return slim.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.transform(turns, lambda t: F.struct(t["id"], t["length"])).alias("turns")
    )


def prefix(path: str, depth: Column) -> Column:
    """The first ``depth`` turn ids of the column ``path``."""
    return F.substring(path, F.lit(1), depth.cast("int") * ID)


def distinct_strings(strings: DataFrame) -> DataFrame:
    """``(path, lengths, part, smallest, n, ids)``: equal conversations as one string.

    The ids of a string's conversations are listed in ``parts`` of 65,536 possible ids, so
    that copies of one conversation, however many, never form one long row.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    return strings.select(
        "conv_id", path.alias("path"), F.col("turns.length").alias("lengths"), F.shiftright("conv_id", 16).alias("part")
    ).groupBy("path", "part").agg(
        F.first("lengths").alias("lengths"), F.min("conv_id").alias("smallest"), F.count("*").alias("n"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
    )


def burst(strings: DataFrame, folder: str, capacity: int) -> tuple[DataFrame, DataFrame | None]:
    """``strings`` with their container's ``depth``, and the trie nodes ``(head, depth, length)`` above all containers.

    A string that ends at such a node is in a container of its own, at the node's depth.
    """
    active, placed, heads = strings.withColumn("depth", F.lit(0)), [], []
    for step in count():
        first = F.min(F.struct("path", "lengths"))
        over = (
            active.groupBy(prefix("path", F.col("depth")).alias("head"), "depth")
            .agg(F.count("*").alias("strings"), first.alias("first"), F.max("path").alias("last"))
            .where((F.col("strings") > capacity) & (F.col("first.path") != F.col("last")))
        )
        # The first and the last string in sorted order share what all strings share.
        turns = F.sequence(F.col("depth"), F.size("first.lengths"))
        shared = F.array_max(F.filter(turns, lambda i: prefix("first.path", i) == prefix("last", i)))
        over.withColumn("shared", shared).write.parquet(f"{folder}/over-{step}")
        over = strings.sparkSession.read.parquet(f"{folder}/over-{step}")
        if over.isEmpty():
            break
        heads.append(over.select("first", F.explode(F.sequence("depth", "shared")).alias("depth")).select(
            prefix("first.path", F.col("depth")).alias("head"), "depth",
            F.coalesce(F.get("first.lengths", F.col("depth") - 1), F.lit(0)).alias("length"),
        ))
        moved = active.withColumn("head", prefix("path", F.col("depth"))).join(over.select("head", "depth", "shared"), ["head", "depth"], "left")
        ends = F.size("lengths") == F.col("shared")
        moved.select(
            *strings.columns, F.coalesce(F.col("shared") + F.when(ends, 0).otherwise(1), "depth").alias("depth"),
            (F.col("shared").isNull() | ends).alias("placed"),
        ).write.parquet(f"{folder}/moved-{step}")
        moved = strings.sparkSession.read.parquet(f"{folder}/moved-{step}")
        placed.append(moved.where("placed").drop("placed"))
        active = moved.where("NOT placed").drop("placed")
    return reduce(DataFrame.unionByName, placed, active), reduce(DataFrame.unionByName, heads) if heads else None


@dataclass(slots=True)
class Node:
    """A trie node while its container is swept."""

    depth: int
    length: int
    parent: Node | None
    smallest: int = 1 << 63
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: hashlib._Hash | None = None

    def close(self) -> None:
        """Complete the sums and add them to the parent's."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.length
        if self.parent:
            self.parent.smallest = min(self.parent.smallest, self.smallest)
            self.parent.n_convs += self.n_convs
            self.parent.n_children += 1
            self.parent.n_leaves += self.n_leaves
            self.parent.saved += self.saved


def sweep(strings: Iterable[dict], depth: int) -> list[Node]:
    """All nodes from ``depth`` on of a container's sorted strings; the first is its top."""
    nodes: list[Node] = []
    stack: list[Node] = []
    last = b""
    for string in strings:
        path, lengths = string["path"], string["lengths"]
        shared = depth
        while shared < min(len(path), len(last)) // ID and path[shared * ID : (shared + 1) * ID] == last[shared * ID : (shared + 1) * ID]:
            shared += 1
        while len(stack) > shared - depth + 1:
            stack.pop().close()
        for d in range(depth + len(stack), len(lengths) + 1):
            stack.append(Node(d, lengths[d - 1] if d else 0, stack[-1] if stack else None))
            nodes.append(stack[-1])
        node = stack[-1]
        node.smallest = min(node.smallest, string["smallest"])
        node.n_convs += string["n"]
        if node.ends:
            node.ends.update(b",")
        else:
            node.ends = hashlib.sha256()
        node.ends.update(string["ids"].encode())
        last = path
    while stack:
        stack.pop().close()
    return nodes


SWEPT = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("ends_sha256", pa.string()), ("top", pa.binary()),
])


def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers in a partition; ``top`` is the path of a container's first node."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (head, depth), strings in groupby(rows, itemgetter("head", "depth")):
        nodes = sweep(strings, depth)
        for i in range(0, len(nodes), 10_000):
            part = nodes[i : i + 10_000]
            columns = zip(*(
                (
                    n.smallest, n.depth, n.parent.smallest if n.parent else None, n.n_convs, n.n_children, n.n_leaves, n.saved,
                    n.ends.hexdigest() if n.ends else NO_ENDS, None if n.parent else head,
                ) for n in part
            ))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SWEPT)], schema=SWEPT)


def joined_heads(tops: DataFrame, heads: DataFrame) -> DataFrame:
    """The nodes above all containers, ``(head, ...)``, from what the containers' first nodes report."""
    at, depth = F.col("at"), F.col("depth")
    # A container at a trie node itself holds the strings that end there.
    ends = tops.join(heads.select(F.col("head").alias("top"), F.lit(True).alias("ends")), "top", "left").withColumn(
        "ends", F.coalesce("ends", F.lit(False))
    )
    below = ends.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), depth - F.when(F.col("ends"), 0).otherwise(1))))
    sums = below.groupBy(prefix("top", at).alias("head")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.when(~F.col("ends") & (at == depth - 1), 1).otherwise(0)).alias("n_children"),
        F.sum(F.when(F.col("ends"), 0).otherwise(F.col("n_leaves"))).alias("n_leaves"),
        F.sum(F.when(F.col("ends"), 0).otherwise(F.col("saved_tokens"))).alias("saved_tokens"),
        F.coalesce(F.max(F.when(F.col("ends") & (at == depth), F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    known = heads.join(sums, "head").withColumn("own", (F.col("n_convs") - 1) * F.col("length"))
    above = known.select("head", "depth", "own", F.explode(F.sequence(F.lit(0), "depth")).alias("at")).groupBy(
        prefix("head", F.col("at")).alias("head")
    ).agg(F.sum("own").alias("own"), F.sum(F.when(F.col("at") == F.col("depth") - 1, 1).otherwise(0)).alias("heads"))
    return known.drop("own").join(above, "head").select(
        "head", "conv_id", F.col("depth").cast("long"), "n_convs", (F.col("n_children") + F.col("heads")).alias("n_children"),
        "n_leaves", (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"), "ends_sha256",
    )


def conversation_trie(strings: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The nodes of the trie over ``strings (conv_id, turns)``, as ``turn_strings`` gives them.

    A node stands for the conversations that start with the same ``depth`` turns, its
    members; the root has no turns.  Returns for each node the smallest ``conv_id`` of its
    members, ``depth``, the parent's smallest member (null for the root), the numbers of
    members, children and leaves below, ``saved_tokens`` (characters that members after the
    first need not store again, in the whole subtree), and the SHA-256 of the sorted,
    comma-joined ids of the conversations that end at the node.

    A conversation without turns ends at the root.  Without conversations there is no node.
    A conversation is held as one row of some 20 bytes a turn.
    """
    folder = scratch_path(strings.sparkSession, "conversation-trie")
    distinct_strings(strings).write.parquet(f"{folder}/strings")
    placed, heads = burst(strings.sparkSession.read.parquet(f"{folder}/strings"), folder, capacity)
    sorted_strings = (
        placed.withColumn("head", prefix("path", F.col("depth"))).repartition("head")
        .sortWithinPartitions("head", "path", "part")
    )
    nodes = sorted_strings.mapInArrow(swept, f"{NODE}, top binary")
    if heads is None:
        return nodes.drop("top")
    nodes.write.parquet(f"{folder}/nodes")
    nodes = strings.sparkSession.read.parquet(f"{folder}/nodes")
    tops = nodes.where("top IS NOT NULL")
    joined_heads(tops, heads).write.parquet(f"{folder}/heads")
    upper = strings.sparkSession.read.parquet(f"{folder}/heads")
    parents = upper.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    columns = [field.split()[0] for field in NODE.split(", ")]

    def under_parent(found: DataFrame, path: str) -> DataFrame:
        above = F.when(F.col("depth") > 0, prefix(path, F.col("depth") - 1))
        return found.drop("parent_conv_id").withColumn("above", above).join(parents, "above", "left").select(columns)

    return (
        nodes.where("top IS NULL").select(columns)
        .union(under_parent(tops.join(upper.select(F.col("head").alias("top")), "top", "left_anti"), "top"))
        .union(under_parent(upper, "head"))
    )
