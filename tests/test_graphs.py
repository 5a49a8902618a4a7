"""Forest roots and node influence against plain calculations."""

import random

import numpy as np
import pytest

from tessera.operators.graphs import forest_roots, page_rank


def test_roots_of_chains_bushes_and_circles(spark):
    parents = {i: i - 1 if i else None for i in range(200)}  # a long chain
    parents |= {1000 + i: 999 for i in range(5)} | {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2001, 2004: 2004}  # unknown parent, circles
    rng = random.Random(3)
    parents |= {3000 + i: 3000 + rng.randrange(i) if i else None for i in range(300)}
    expected = {}
    for node in parents:
        at, depth = node, 0
        while parents[at] in parents and depth < 1000:
            at, depth = parents[at], depth + 1
        if depth < 1000:
            expected[node] = (at, depth)
    df = spark.createDataFrame(list(parents.items()), "id int, above int")
    assert {r.id: (r.root, r.depth) for r in forest_roots(df, "id", "above").collect()} == expected
    assert forest_roots(df.limit(0), "id", "above").count() == 0


def plain_influence(nodes, edges):
    at, out = {n: i for i, n in enumerate(nodes)}, {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    move = np.zeros((len(nodes), len(nodes)))
    for a in nodes:
        for b in out.get(a, nodes):
            move[at[b], at[a]] += 1 / len(out.get(a, nodes))
    r = np.linalg.solve(np.eye(len(nodes)) - 0.85 * move, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, r))


def test_influence_with_circles_and_ends(spark):
    rng = random.Random(1)
    nodes = list(range(40))
    edges = sorted({(a, b) for a, b in ((rng.randrange(30), rng.randrange(40)) for _ in range(90)) if a != b} | {(0, 1), (1, 0)})
    ids = spark.createDataFrame([(n,) for n in nodes], "n int")
    links = spark.createDataFrame(edges, "a int, b int")
    got = {r.n: r.influence for r in page_rank(ids, links, "n", "a", "b").collect()}
    assert got == pytest.approx(plain_influence(nodes, edges), rel=1e-6)
    assert {r.influence for r in page_rank(ids, links.limit(0), "n", "a", "b").collect()} == {1 / 40}
