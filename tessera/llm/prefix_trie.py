"""The trie of all conversations by their common first turns, with subtree totals.

Two conversations share a node for every turn up to which they are the same.
Every turn row names its node by digests of the turns so far, which come from
running sums over sorted parts, so even one endless conversation is spread over
many tasks. Grouping by the name then gives the nodes.

Nodes of a single conversation have totals that follow from their place. For the
shared ones, totals move up by time-forward processing: nodes come sorted from
the deepest level up, each sends its total to its parent through a priority queue
that spills to disk, and finds there what its own children have sent. Subtrees of
few conversations are shards that are processed side by side; what their roots
send is then passed up through the few nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import map_batches, saved

#: A node is named by its depth and 128 bits of the turns that lead to it.
NODE = ["depth", "x", "y"]
_NODE_DDL = "depth bigint, x bigint, y bigint"
#: Stands for a missing id; sorts before all others.
_NO_ID = -(1 << 63)
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory and the rest in sorted runs on disk."""

    def __init__(self, limit: int = 500_000):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.limit:
            run = tempfile.TemporaryFile()
            for old in sorted(self.heap):
                pickle.dump(old, run)
            run.seek(0)
            self.heap = []
            self._advance(run)
        heapq.heappush(self.heap, item)

    def _advance(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def pop_up_to(self, key: tuple) -> Iterator[tuple]:
        """Take out all items that begin with ``key`` or sort before it."""
        while True:
            least = min(self.heap[:1] + [item for item, *_ in self.runs[:1]], default=None)
            if least is None or least[: len(key)] > key:
                return
            if self.heap[:1] == [least]:
                heapq.heappop(self.heap)
            else:
                *_, run = heapq.heappop(self.runs)
                self._advance(run)
            yield least


def _before(rows: DataFrame, combine: Callable[[str], Column], *columns: str) -> DataFrame:
    """``columns`` combined over the earlier parts of a conversation, for every later part.

    Parts are ranges of one order, so only the last conversation of a part can go
    on in the next: there is at most one row for each part.
    """
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv", "part").agg(*[combine(c).alias(c) for c in columns])
    return totals.select("conv", "part", *[combine(c).over(earlier).alias(f"{c}_before") for c in columns]).dropna()


def turn_nodes(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The node of every turn: ``conv``, ``depth``, ``x`` and ``y``, those of its parent (``px``, ``py``) and the ``chars`` of the text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.coalesce(F.col(conv_col).cast("long"), F.lit(_NO_ID)).alias("conv"), F.col(turn_col).alias("turn"), F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.lit(1).alias("one"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    ranged = rows.repartitionByRange(F.col("conv"), *order).withColumn("part", F.spark_partition_id())
    local = F.row_number().over(Window.partitionBy("conv", "part").orderBy(*order))
    placed = saved(ranged.withColumn("place", local), "turn-places")
    depth = (F.col("place") + F.coalesce("one_before", F.lit(0))).cast("long")
    placed = placed.join(F.broadcast(_before(placed, F.sum, "one")), ["conv", "part"], "left").select("conv", "part", "chars", "a", "b", depth.alias("depth"))

    # Exclusive or over the digests of turns with their depth names the sequence up to here.
    own = placed.withColumns({c: F.xxhash64("depth", c) for c in "ab"})
    so_far = Window.partitionBy("conv", "part").orderBy("depth")
    named = saved(own.withColumns({"x": F.bit_xor("a").over(so_far), "y": F.bit_xor("b").over(so_far)}), "turn-nodes")
    named = named.join(F.broadcast(_before(named, F.bit_xor, "a", "b")), ["conv", "part"], "left")
    x, y = (F.col(c).bitwiseXOR(F.coalesce(before, F.lit(0))) for c, before in (("x", "a_before"), ("y", "b_before")))
    return named.select("conv", "depth", x.alias("x"), y.alias("y"), x.bitwiseXOR(F.col("a")).alias("px"), y.bitwiseXOR(F.col("b")).alias("py"), "chars")


def pass_up(nodes: DataFrame) -> DataFrame:
    """Totals of the subtree of every node within its ``shard``.

    ``nodes`` come with what has already arrived from children that are not
    among them. What the top of a shard sends up is left to the caller.
    """
    columns = ["shard", *NODE, "px", "py", "n_convs", "chars", *_TOTALS]

    def build():
        queue = SpillingQueue()

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            out = []
            for shard, depth, x, y, px, py, n_convs, chars, children, leaves, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                here = (shard, -depth, x, y)
                for *to, sent_leaves, sent_tokens in queue.pop_up_to(here):
                    if tuple(to) == here:
                        children, leaves, tokens = children + 1, leaves + sent_leaves, tokens + sent_tokens
                leaves, tokens = leaves or 1, tokens + (n_convs - 1) * chars
                queue.push((shard, 1 - depth, px, py, leaves, tokens))
                out.append((depth, x, y, px, py, children, leaves, tokens))
            if out:
                yield dict(zip([*NODE, "px", "py", *_TOTALS], zip(*out)))

        return step

    ordered = nodes.select(columns).repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "x", "y")
    return map_batches(ordered, build, f"{_NODE_DDL}, px bigint, py bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")


def _arrivals(children: DataFrame) -> DataFrame:
    """What the parents of ``children`` receive from them."""
    return children.groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at a node, in ascending order.

    The ids of a node are hashed as they arrive and never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for node, members in groupby(rows, key=lambda row: row[:3]):
            digest, comma = hashlib.sha256(), b""
            for *_, conv in members:
                digest.update(comma + (b"" if conv == _NO_ID else b"%d" % conv))
                comma = b","
            yield (*node, digest.hexdigest())

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = run(batches)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], [*NODE, "ends_sha256"])

    ordered = ends.select(*NODE, "conv").repartition(*NODE).sortWithinPartitions(*NODE, "conv")
    return ordered.mapInArrow(batched, f"{_NODE_DDL}, ends_sha256 string")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", shard_size: int = 10_000,
) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``conversations`` may name further ones in ``conv_col`` that have no turns.
    Turns are in the order of ``turn_col``, null first; equal numbers are
    ordered by content. A null role or text counts as empty, a repeated row as
    one more turn. Turns without an id are one conversation, the first of all.
    No conversations give no rows. Other columns are ignored.

    Returns ``conv_id`` (the smallest conversation that begins like this),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (of the subtree), ``saved_tokens`` (characters of the subtree's turns that
    need not be read again because conversations share them) and
    ``ends_sha256`` (digest of the ids that end here). Subtrees of up to
    ``shard_size`` conversations are shards. Above them there is at most one
    node a level for every ``shard_size`` conversations; one task takes these.
    """
    rows = turn_nodes(turns, conv_col, turn_col, role_col, text_col)
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(F.coalesce(F.col(conv_col).cast("long"), F.lit(_NO_ID))))
    zero = {c: F.lit(0).cast("long") for c in rows.columns[1:]}
    rows = rows.unionByName(ids.distinct().withColumns(zero))

    nodes = saved(rows.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), *[F.first(c).alias(c) for c in ("px", "py", "chars")]
    ), "trie-nodes")
    ends = rows.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("conv", "end.*")

    # A conversation is alone from some turn on; there the totals are known.
    alone = _arrivals(nodes.where("n_convs = 1 and depth > 0").withColumns({"n_leaves": F.lit(1), "saved_tokens": F.lit(0)}))
    shared = saved(nodes.where("n_convs > 1").join(alone, NODE, "left").fillna(0, _TOTALS), "shared-nodes")
    top = shared.where(F.col("n_convs") > shard_size).withColumn("shard", F.lit(0).cast("long"))
    roots = rows.join(top, NODE, "left_anti").groupBy("conv").agg(F.min(F.struct(*NODE)).alias("root"))
    low = shared.where(F.col("n_convs") <= shard_size).join(roots, "conv").withColumn("shard", F.xxhash64("root"))
    low_totals = saved(pass_up(low), "shard-totals")
    sent = _arrivals(low_totals).join(top.select(NODE), NODE, "left_semi")
    received = top.unionByName(sent, allowMissingColumns=True).groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in ("shard", "px", "py", "n_convs", "chars")], *[F.sum(c).alias(c) for c in _TOTALS]
    )
    totals = low_totals.unionByName(pass_up(received)).select(*NODE, *_TOTALS)

    parents = shared.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv").alias("parent"))
    known = nodes.join(totals, NODE, "left").join(end_digests(ends), NODE, "left").join(parents, ["depth", "px", "py"], "left")
    ended = F.col("ends_sha256").isNotNull()
    return known.select(
        _id("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, _id(F.coalesce("parent", "conv"))).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.when(ended, 0).otherwise(1)).cast("long").alias("n_children"), F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _id(conv: Column | str) -> Column:
    return F.nullif(F.col(conv) if isinstance(conv, str) else conv, F.lit(_NO_ID))
