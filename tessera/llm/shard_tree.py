"""Placement of documents in shards by a weighted hash tree.

Shards stand in racks, and racks in regions. A document descends from the root:
at each level every branch draws an exponential waiting time from the hash of
the document's id and the branch's name, at a rate of the branch's weight, and
the shortest wait wins. A branch's draws depend on nothing but its own name and
weight, so documents only move between branches whose weights change. Shards
that join later form a branch of their own beside the earlier ones of their
region: they take documents from everywhere, and nothing moves between the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import global_row_number
from tessera.sources.tables import read_table


@dataclass(frozen=True)
class Shard:
    """A place for documents. ``joined`` counts the extensions of the tree before this shard came."""

    number: int
    region: int
    rack: int
    weight: float = 1.0
    joined: int = 0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """``regions`` with ``racks`` each, every one with ``shards`` of equal weight, numbered from 0."""
    return [Shard(i, i // (racks * shards), i // shards % racks) for i in range(regions * racks * shards)]


def extended(tree: Sequence[Shard], places: Sequence[tuple[int, int]], weight: float = 1.0) -> list[Shard]:
    """``tree`` with a new shard at each (region, rack) in ``places``."""
    number, joined = (max((getattr(s, a) for s in tree), default=-1) + 1 for a in ("number", "joined"))
    return [*tree, *(Shard(number + i, *place, weight, joined) for i, place in enumerate(places))]


def _branches(tree: Sequence[Shard]) -> list[list[tuple[str, float, int]]]:
    """For each inner node, the name, weight and node number of its branches; leaves have their shard's number."""
    nodes: list[dict[str, list]] = [{}]
    for s in tree:
        if s.weight > 0:
            at = 0
            for name in (f"{s.region}+{s.joined}", f"{s.region}+{s.joined}/{s.rack}"):
                if name not in nodes[at]:
                    nodes[at][name] = [0.0, len(nodes)]
                    nodes.append({})
                nodes[at][name][0] += s.weight
                at = nodes[at][name][1]
            nodes[at][f"shard {s.number}"] = [s.weight, s.number]
    return [[(name, *rest) for name, rest in node.items()] for node in nodes]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """Number of the shard for ``key``. All null keys go to the same shard, and none to a shard without weight."""
    nodes = _branches(tree)
    if not nodes[0]:
        raise ValueError("no shard has any weight")
    table = F.array(*[
        F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), F.lit(to).alias("to")) for name, weight, to in node])
        for node in nodes
    ])

    def wait(branch: Column) -> Column:
        # 53 bits of the hash make a number between 0 and 1, both excluded.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, branch["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(drawn) / branch["weight"]).alias("wait"), branch["to"].alias("to"))

    at = F.lit(0)
    for _ in ("region", "rack", "shard"):
        at = F.array_min(F.transform(F.get(table, at), wait))["to"]
    return at


def place_documents(
    docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard] | None = None, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16
) -> DataFrame:
    """The shard of every row and its ``slot`` there, numbered from 0 in the order of the ids.

    Returns ``id_col``, ``size`` (bytes of the text and ``overhead``),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard under the
    tree ``grown``, null without one. The id alone decides, so rows that repeat
    an id share its shard, and so do all rows without an id. A null text counts
    as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"), (shard_of(F.col(id_col), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    # One order over all shards, cut into ranges, so a large shard isn't numbered by one task.
    numbered = global_row_number(placed, [F.col("shard"), F.col(id_col), F.col("text_crc32")], "place")
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return (
        numbered.join(F.broadcast(first), "shard")  # one row for each shard
        .select(id_col, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str, id_col: str = "doc_id", files: int = 8) -> None:
    """Write ``docs`` as Parquet, one folder for each shard with up to ``files`` files, so several tasks fill a shard."""
    sharded = docs.withColumn("shard", shard_of(F.col(id_col), tree))
    sharded.repartition(F.col("shard"), F.pmod(F.xxhash64(*docs.columns), F.lit(files))).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Place all documents in forty shards, and show where they go when one more joins."""
    tree = even_tree(regions=4, racks=2, shards=5)
    placed = place_documents(read_table(spark, base, "documents"), tree, extended(tree, [(3, 1)]))
    return placed.withColumn("law", F.lit("key"))
