"""Graph jobs over user links, as iterative DataFrame joins.

Each iteration is a join and a grouped minimum; the state is checkpointed to the
shared checkpoint folder every round, so lineage stays short and a lost executor
only recomputes one round.  The loop on the driver only counts changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir


def resolve_chains(links: DataFrame, node: str = "id", parent: str = "parent") -> DataFrame:
    """Follow ``parent`` pointers from every node of ``links`` to the end of its chain.

    ``links`` has one row per node with its parent (NULL for none).  A walk stops at
    the first node that has no row in ``links`` or whose parent is NULL.  Returns
    ``(node, root_id, hops)``; a walk that revisits a node (a cycle) gives NULL root
    and hops.  Pointer jumping: every round each unresolved node jumps to its
    pointer's pointer, so a chain of length n resolves in about log2(n) rounds.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    base = links.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    known = base.select(F.col("n").alias("k"), F.col("p").alias("kp"))
    # Initial state: one hop from each node.
    st = base.join(known, base["p"] == known["k"], "left").select(
        "n",
        F.when(F.col("p").isNull(), F.col("n")).otherwise(F.col("p")).alias("ptr"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("hops"),
        (F.col("p").isNull() | F.col("k").isNull() | F.col("kp").isNull()).alias("done"),
    ).checkpoint()
    resolved = st.where("done").count()
    while True:
        nxt = st.select(
            F.col("n").alias("m"), F.col("ptr").alias("ptr2"),
            F.col("hops").alias("hops2"), F.col("done").alias("done2"),
        )
        todo = st.where(~F.col("done")).join(nxt, F.col("ptr") == F.col("m"), "left")
        advanced = todo.select(
            "n",
            F.col("ptr2").alias("ptr"),
            (F.col("hops") + F.col("hops2")).alias("hops"),
            F.col("done2").alias("done"),
        )
        st = st.where("done").unionByName(advanced).checkpoint()
        now = st.where("done").count()
        if now == resolved:
            break
        resolved = now
    return st.select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest labelled node of its connected component.

    ``nodes`` has ``(node STRING, label BIGINT)``: the nodes that name components
    carry their own id as label, helper nodes (such as a shared e-mail address) carry
    NULL.  ``edges`` has ``(src, dst)`` node names and is taken as undirected.  A
    group that shares one helper node is a star, not all pairs, so a popular address
    costs one edge per member.  Each round takes the minimum label over neighbours
    and then shortcuts through the label's own label.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    labels = nodes.select("node", "label").checkpoint()
    while True:
        msgs = both.join(labels, both["src"] == labels["node"]).where(F.col("label").isNotNull()) \
            .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("incoming"))
        stepped = labels.join(msgs, "node", "left").select(
            "node",
            F.least("label", "incoming").alias("label"),
            F.col("label").alias("before"),
        )
        # Shortcut: a node labelled L takes the label of the node named by L.
        named = nodes.where(F.col("label").isNotNull()).select(
            F.col("label").alias("lid"), F.col("node").alias("lnode")
        )
        lookup = stepped.select(F.col("node").alias("lnode"), F.col("label").alias("llabel"))
        via = named.join(lookup, "lnode").select("lid", "llabel")
        shortcut = stepped.join(via, stepped["label"] == via["lid"], "left").select(
            "node",
            F.least("label", "llabel").alias("label"),
            "before",
        ).checkpoint()
        changed = shortcut.where(
            ~F.col("label").eqNullSafe(F.col("before"))
        ).count()
        labels = shortcut.drop("before")
        if changed == 0:
            return labels
