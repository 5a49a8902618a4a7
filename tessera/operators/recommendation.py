"""Recommendations from who picked the same items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_dir


def alike(picks: DataFrame, one: str, other: str) -> DataFrame:
    """Each ``one`` with the ``leader`` and the number of all (``alike``) that have exactly the same set of ``other``.

    Sets are compared by their sizes and 128 bits of digest, so no set is ever
    held in one place. ``picks`` are distinct pairs.
    """
    sets = picks.groupBy(one).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(other)).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), other)).alias("y")
    ).checkpoint()
    leaders = sets.groupBy("n", "x", "y").agg(F.min(one).alias("leader"), F.count(F.lit(1)).alias("alike")).checkpoint()
    return sets.join(leaders, ["n", "x", "y"]).select(one, "leader", "alike")


def join_in_parts(left: DataFrame, right: DataFrame, key: str, spread: str, rows: int = 1_000) -> DataFrame:
    """Join on ``key``, where every key with over ``rows`` rows of ``left`` is cut into parts by ``spread``.

    A part meets all rows of ``right`` with its key, so these are repeated for
    each part; the pairs of a very common key then come from many tasks.
    """
    parts = left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows).alias("parts")).where("parts > 1").checkpoint()
    n = F.coalesce("parts", F.lit(1))
    cut = left.join(parts, key, "left").withColumn("part", F.pmod(F.xxhash64(spread), n)).drop("parts")
    repeated = right.join(parts, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), n - 1))).drop("parts")
    return cut.join(repeated, [key, "part"]).drop("part")


def recommend_by_shared_picks(picks: DataFrame, user: str, item: str, k: int = 10) -> DataFrame:
    """The ``k`` items closest to those that a user has picked, without these: ``user``, ``rank``, ``item`` and ``score``.

    Two items are related by the cosine of the sets of users who picked them,
    and an item's score is the sum of its relations to the user's own. Scores
    equal to nine decimals tie, and the smaller item goes first. Repeated picks
    count once, and those without a user or an item not at all. Users without a
    related item have no row.

    Users with the same picks get the same list, and items picked by the same
    users have the same scores. So one of each kind stands for all: millions of
    users with a single pick cost no more than the items they picked, and what
    only one tireless user picked is a single item to all others.
    """
    scratch_dir(picks.sparkSession)
    picks = picks.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    users = alike(picks, "user", "item").checkpoint()
    by_leaders = picks.join(users.where("user = leader").select("user", F.col("alike").alias("users")), "user").checkpoint()
    items = alike(by_leaders, "item", "user").checkpoint()
    audience = by_leaders.groupBy("item").agg(F.sum("users").alias("audience"))
    leading = items.where("item = leader").join(audience, "item").select("item", F.col("alike").alias("items"), "audience").checkpoint()
    cells = by_leaders.join(leading, "item").checkpoint()

    first = cells.select("user", "users", *[F.col(c).alias(f"{c}_1") for c in ("item", "items", "audience")])
    second = cells.select("user", *[F.col(c).alias(f"{c}_2") for c in ("item", "items", "audience")])
    shared = join_in_parts(first, second, "user", "item_1").where("item_1 < item_2").groupBy("item_1", "item_2").agg(
        F.sum("users").alias("both"), *[F.first(c).alias(c) for c in ("items_1", "items_2", "audience_1", "audience_2")]
    )
    cosine = F.col("both") / F.sqrt(F.col("audience_1").cast("double") * F.col("audience_2"))
    # Both directions; the items that the picked one stands for all add their relation.
    ways = F.array(*[
        F.struct(F.col(f"item_{a}").alias("item"), F.col(f"item_{b}").alias("near"), (cosine * F.col(f"items_{a}")).alias("relation"))
        for a, b in ((1, 2), (2, 1))
    ])
    relations = shared.select(F.inline(ways)).checkpoint()
    scores = join_in_parts(cells.select("user", "item"), relations, "item", "user").groupBy("user", "near").agg(F.sum("relation").alias("score"))
    unseen = scores.join(cells.select("user", F.col("item").alias("near")), ["user", "near"], "left_anti")

    def best(rows: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy("user").orderBy(F.round("score", 9).desc(), by)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # An item that isn't among the first k of its kind can't be among the first k of all.
    place = F.row_number().over(Window.partitionBy("leader").orderBy("item"))
    members = items.withColumn("place", place).where(F.col("place") <= k).select(F.col("leader").alias("near"), "item")
    lists = best(best(unseen, "near").drop("rank").join(members, "near"), "item").select(F.col("user").alias("leader"), "rank", "item", "score").checkpoint()
    return users.join(lists, "leader").select(F.col("user").alias(user), "rank", F.col("item").alias(item), "score")
