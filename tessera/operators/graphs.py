"""Graph measures as repeated joins: roots of a forest and the influence of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_dir


def forest_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """The ``root`` and ``depth`` of every node of a forest.

    ``nodes`` has one row for each node. A node whose parent is null or not
    among the nodes is a root of depth 0. Every step doubles the distance that
    the others have gone up, so even a very long chain takes few steps. Nodes
    whose parents lead round in a circle have no row.
    """
    scratch_dir(nodes.sparkSession)
    known = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent")).checkpoint()
    linked = known.join(known.select(F.col("node").alias("parent"), F.lit(1).alias("depth")), "parent", "left")
    below = F.col("depth").isNotNull()
    now = linked.select(
        "node", F.when(below, F.col("parent")).otherwise(F.col("node")).alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), (~below).alias("done")
    ).checkpoint()
    finished = now.where("done").count()
    while True:
        ahead = now.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("done").alias("arrived"))
        moved = now.where("not done").join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("arrived").alias("done"))
        now = now.where("done").unionByName(moved).checkpoint()
        # Each depth has nodes up to the largest; once a step brings nobody home, only circles are left.
        before, finished = finished, now.where("done").count()
        if finished == before:
            return now.where("done").select(F.col("node").alias(node), "root", "depth")


def page_rank(nodes: DataFrame, edges: DataFrame, node: str, source: str, target: str, damping: float = 0.85, error: float = 1e-7) -> DataFrame:
    """``influence`` of every node: the share of time that a random reader spends there.

    The reader follows one of the node's edges with probability ``damping``, and
    goes anywhere otherwise, as after a node without edges. All that goes
    anywhere is spread evenly, so it only scales the result: every node starts
    with 1 and passes on what it has received, until what is still on its way is
    too little to change any value by the share ``error``. ``nodes`` are distinct
    and ``edges`` are distinct pairs of them.
    """
    scratch_dir(nodes.sparkSession)
    out = edges.groupBy(source).agg((F.lit(damping) / F.count(F.lit(1))).alias("share")).checkpoint()
    links = edges.join(out, source).select(F.col(source).alias("from"), F.col(target).alias("to"), "share").checkpoint()
    moving = nodes.select(F.col(node).alias("from"), F.lit(1.0).alias("amount"))
    total = moving
    while True:
        moving = links.join(moving, "from").groupBy(F.col("to").alias("from")).agg(F.sum(F.col("share") * F.col("amount")).alias("amount")).checkpoint()
        total = total.unionByName(moving).groupBy("from").agg(F.sum("amount").alias("amount")).checkpoint()
        if (moving.agg(F.sum("amount")).first()[0] or 0.0) * damping / (1 - damping) <= error:
            everything = total.agg(F.sum("amount").alias("everything"))
            return total.join(F.broadcast(everything)).select(F.col("from").alias(node), (F.col("amount") / F.col("everything")).alias("influence"))
