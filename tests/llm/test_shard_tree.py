"""Placement in shards: shares follow the weights, and little moves when the tree changes."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tessera.llm import shard_tree

TREE = shard_tree.even_tree(2, 2, 3)


def places(spark, tree, n=24_000):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_tree.shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_shares_follow_the_weights(spark):
    tree = [replace(s, weight=[1.0, 3.0, 0.0][s.number % 3]) for s in TREE]
    count = Counter(places(spark, tree).values())
    assert set(count) == {s.number for s in tree if s.weight}
    assert all(abs(n - 24_000 * tree[k].weight / 16) < 250 for k, n in count.items())
    with pytest.raises(ValueError):
        shard_tree.shard_of(F.lit(1), [])


def test_only_new_shards_receive(spark):
    old, tree = places(spark, TREE), TREE
    for new in ([(1, 0)], [(0, 1), (5, 0)]):
        tree = shard_tree.extended(tree, new)
        now = places(spark, tree)
        moved = Counter(now[i] for i in old if now[i] != old[i])
        assert set(moved) == {s.number for s in tree[-len(new):]}
        assert all(abs(n - 24_000 / len(tree)) < 250 for n in moved.values())
        old = now


def test_a_lighter_shard_only_gives_to_others(spark):
    # Region 0 keeps what it has and only receives.
    lighter = [replace(s, weight=0.5) if s.number == 11 else s for s in TREE]
    old, now = places(spark, TREE), places(spark, lighter)
    region = lambda k: TREE[k].region
    assert all(now[i] == old[i] for i in old if region(old[i]) == 0)
    assert any(region(now[i]) == 0 for i in old if region(old[i]) == 1)


def test_rows_have_gapless_slots(spark, tmp_path):
    texts = {i: f"text é {i}" for i in range(200)} | {500: None, 501: ""}
    rows = [*texts.items(), (7, texts[7]), (None, "a"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("shard", "size", "place")}).repartition(5)
    got = shard_tree.place_documents(docs, TREE, shard_tree.extended(TREE, [(0, 0)])).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted((str(k), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in rows)
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert all(r.grown_shard in (r.shard, 12) for r in got)
    assert shard_tree.place_documents(docs.limit(0), TREE).count() == 0

    shard_tree.write_shards(docs.drop("shard"), TREE, str(tmp_path / "shards"), files=2)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r.doc_id, r.shard) for r in written.collect()) == Counter((r.doc_id, r.shard) for r in got)
