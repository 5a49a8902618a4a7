"""Connected components of an undirected graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node of ``edges`` can reach, as ``node`` and ``root``.

    Alternates two steps until nothing changes. The large star ties every larger
    neighbour of a node to its smallest neighbour, the small star every smaller
    one. The number of edges never grows, and long chains shorten by a constant
    factor in every step. A node's minimum is an aggregate that combines before
    the shuffle and is saved before the edges are joined to it, so Spark can split
    the edges of a node with very many neighbours. The edges of every step are
    written to the shared scratch folder.
    """
    now = saved(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "edges"
    )
    seen = _digest(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "lowest")
        large = both.join(low, "u").where("v > u and v != low").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = saved(large.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        small = (
            large.join(low, "u")
            # Every node keeps its edge to the minimum, and its other smaller neighbours get one too.
            .select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
            .where("u != v").distinct()
        )
        now = saved(small, "edges")
        before, seen = seen, _digest(now)
        if seen == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    """Count and combined hash of the edges: equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
