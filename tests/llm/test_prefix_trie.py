"""The prefix trie against a plain version. All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(convs):
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            for totals, more in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                totals[node[:-1]] += more
    least = lambda ids: min(ids, key=lambda c: (c is not None, c or 0))
    return {
        (
            least(ids), len(node), least(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join("" if c is None else str(c) for c in sorted((c for c in ids if len(convs[c]) == len(node)), key=lambda c: (c is not None, c or 0))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def test_trie_equals_brute_force(spark):
    rng = random.Random(4)
    convs = {c: [("user" if d % 2 else "", rng.choice(["yes", "no é", ""])) for d in range(rng.randint(0, 6))] for c in [*range(-3, 60), None]}
    convs |= {100 + i: [("user", "hello")] * 40 for i in range(5)}  # long copies
    # Null and empty texts and roles are alike; the first turn has no number.
    rows = [(c, d or None, role or None, text or None) for c, turns in convs.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).withColumns({c: F.lit("x") for c in ("conv", "depth", "part", "x")})
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    expected = plain_trie(convs)
    for size in (1, 4, 10_000):
        got = [tuple(r) for r in prefix_trie.conversation_trie(turns, ids, shard_size=size).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_one_conversation_over_many_parts(spark):
    # Sequences are named alike however the turns are cut into parts.
    turns = spark.range(3000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), (F.col("id") % 5).cast("string").alias("text"))
    nodes = prefix_trie.turn_nodes(turns.union(turns.withColumn("conv_id", F.lit(8)).where("turn < 2000")))
    both = nodes.groupBy("depth", "x", "y").count().groupBy("count").count().collect()
    assert {r[0]: r[1] for r in both} == {2: 2000, 1: 1000}
    top = prefix_trie.conversation_trie(turns).where("depth = 3000").first()
    assert (top.conv_id, top.parent_conv_id, top.n_children, top.n_leaves) == (7, 7, 0, 1)


def test_queue_spills():
    queue, rng = prefix_trie.SpillingQueue(limit=10), random.Random(1)
    items = [(rng.randint(0, 50), rng.randint(0, 9), i) for i in range(500)]
    for item in items:
        queue.push(item)
    got = [x for key in range(51) for x in queue.pop_up_to((key,))]
    assert got == sorted(items) and not queue.runs
