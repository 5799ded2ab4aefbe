"""Graph walks as iterated joins: parent chains of a tree and connected components.

Both loops are distributed: every round is a join plus an aggregation over the whole
frontier, the driver only reads one count per round to decide whether to go on, and
each round's state is checkpointed to the shared checkpoint folder so that lineage stays
one round long and a lost executor recomputes a single round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import checkpoint_dir

ROOT, MISSING, CYCLE = "root", "missing_parent", "cycle"


def parent_chains(nodes: DataFrame, node: str, parent: str, label: str | None = None,
                  max_rounds: int = 10_000) -> DataFrame:
    """Walk each node's chain: itself, its parent, the parent's parent and so on.

    A chain stops at a null parent (``root``), at a parent that names no node
    (``missing_parent``) or just before a node would repeat (``cycle``). Returns the
    node, ``chain`` (ids from the node upward), ``labels`` (the same order) and ``stop``.
    One round extends every open chain by one step, and only open chains are carried to
    the next round; a chain is never longer than the number of nodes, and the walk raises
    rather than return open chains.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    lab = F.col(label) if label else F.lit(None).cast("string")
    state = nodes.select(F.col(node).alias("node"), F.array(F.col(node)).alias("chain"),
                         F.array(lab).alias("labels"), F.col(parent).alias("_next"),
                         F.lit(None).cast("string").alias("stop"))
    lookup = nodes.select(F.col(node).alias("_id"), F.col(parent).alias("_up"),
                          lab.alias("_label"))
    finished = []
    for _ in range(max_rounds):
        j = state.join(lookup, state["_next"] == lookup["_id"], "left")
        open_ = F.col("stop").isNull()
        stop = (F.when(open_ & F.col("_next").isNull(), F.lit(ROOT))
                .when(open_ & F.col("_id").isNull(), F.lit(MISSING))
                .when(open_ & F.array_contains("chain", F.col("_next")), F.lit(CYCLE))
                .otherwise(F.col("stop")))
        step = open_ & stop.isNull()
        walked = j.select(
            "node",
            F.when(step, F.concat("chain", F.array("_next"))).otherwise(F.col("chain")).alias("chain"),
            F.when(step, F.concat("labels", F.array("_label"))).otherwise(F.col("labels")).alias("labels"),
            F.when(step, F.col("_up")).otherwise(F.col("_next")).alias("_next"),
            stop.alias("stop")).checkpoint(eager=True)
        # Finished chains stay in this round's checkpoint; only open ones walk on.
        finished.append(walked.where(F.col("stop").isNotNull()).drop("_next"))
        state = walked.where(F.col("stop").isNull())
        if state.isEmpty():
            out = finished[0]
            for f in finished[1:]:
                out = out.unionByName(f)
            return out
    raise RuntimeError(f"parent chains still open after {max_rounds} rounds")


def connected_components(edges: DataFrame, node: str, link: str,
                         max_rounds: int = 10_000) -> DataFrame:
    """Components of the graph in which nodes sharing a ``link`` value are connected.

    The graph stays bipartite (node - link value), so a link value shared by many nodes
    costs one edge per node rather than every pair. Labels start at the node id and the
    minimum is propagated node -> link -> node, each round followed by a pointer jump
    (a node takes its label's label), until nothing changes; a component's id is its
    smallest node. Returns ``(node, component)`` for nodes with at least one edge.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(F.col(node).alias("n"), F.col(link).alias("k")).where(
        F.col("k").isNotNull()).distinct().checkpoint(eager=True)
    labels = e.select("n").distinct().withColumn("c", F.col("n")).checkpoint(eager=True)
    for _ in range(max_rounds):
        per_link = e.join(labels, "n").groupBy("k").agg(F.min("c").alias("kc"))
        proposal = e.join(per_link, "k").groupBy("n").agg(F.min("kc").alias("pc"))
        stepped = labels.join(proposal, "n", "left").select(
            "n", F.least(F.col("c"), F.coalesce(F.col("pc"), F.col("c"))).alias("c"),
            (F.col("pc") < F.col("c")).alias("_moved"))
        # Pointer jump: a label is itself a node of the same component, so taking its
        # label too stays within the component and shortens long chains quickly.
        jumps = labels.select(F.col("n").alias("c"), F.col("c").alias("_cc"))
        new = stepped.join(jumps, "c", "left").select(
            "n", F.least(F.col("c"), F.coalesce(F.col("_cc"), F.col("c"))).alias("c"),
            (F.col("_moved") | (F.col("_cc") < F.col("c"))).alias("_moved")).checkpoint(eager=True)
        moved = not new.where(F.col("_moved")).isEmpty()
        labels = new.drop("_moved")
        if not moved:
            return labels.select(F.col("n").alias(node), F.col("c").alias("component"))
    raise RuntimeError(f"components still changing after {max_rounds} rounds")
