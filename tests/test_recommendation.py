"""Recommendations against a plain calculation over all pairs of items."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

from tessera.operators.recommendation import join_in_parts, recommend_by_shared_picks


def plain_lists(picks, k):
    own, users = defaultdict(set), defaultdict(set)
    for user, item in picks:
        if user is not None and item is not None:
            own[user].add(item)
            users[item].add(user)
    both = Counter(pair for items in own.values() for pair in permutations(items, 2))
    lists = {}
    for user, items in own.items():
        scores = Counter()
        for (a, b), n in both.items():
            if a in items and b not in items:
                scores[b] += n / math.sqrt(len(users[a]) * len(users[b]))
        for rank, (item, score) in enumerate(sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:k], 1):
            lists[user, rank] = (item, round(score, 7))
    return lists


def test_lists_match_all_pairs(spark):
    rng = random.Random(5)
    picks = [(f"u{rng.randrange(40)}", int(rng.paretovariate(0.7)) % 60) for _ in range(200)]
    picks += [("all", i) for i in range(90)]  # one user picks everything, and much that nobody else does
    picks += [(f"same{i}", 3) for i in range(30)] + [(f"pair{i}", j) for i in range(5) for j in (500, 501)]
    picks += [("alone", 900), (None, 3), ("u1", None)] + picks[:20]
    found = recommend_by_shared_picks(spark.createDataFrame(picks, "who string, what long"), "who", "what", 4)
    assert found.columns == ["who", "rank", "what", "score"]
    rows = found.collect()
    assert {(r.who, r["rank"]): (r.what, round(r.score, 7)) for r in rows} == plain_lists(picks, 4) and len(rows) == len(plain_lists(picks, 4))


def test_no_picks_give_no_lists(spark):
    assert recommend_by_shared_picks(spark.createDataFrame([], "who string, what long"), "who", "what").count() == 0


def test_parts_of_a_common_key_lose_no_pair(spark):
    left = spark.createDataFrame([(i % 2 * (i % 5), i) for i in range(100)], "k int, a int")
    right = spark.createDataFrame([(i % 4, i) for i in range(20)], "k int, b int")
    expected = Counter(map(tuple, left.join(right, "k").select("k", "a", "b").collect()))
    assert Counter(map(tuple, join_in_parts(left, right, "k", "a", rows=7).select("k", "a", "b").collect())) == expected
