"""Seeded, partition-independent splits and folds.

Randomness comes from an MD5 digest of the seed and the row key, so the
same key always lands on the same side whatever the row order, the
partitioning or the engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import global_row_number


def key_fraction(key: str | Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:' + key) as an integer, divided by 2^32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)


def holdout_split(keys: DataFrame, key: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """'valid' for keys whose hash fraction is below ``fraction``, else 'train'."""
    return keys.select(
        key, F.when(key_fraction(key, seed) < fraction, "valid").otherwise("train").alias("split")
    )


def positions_within(keys: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """0-based position of each key within its label, ordered by hash then key.

    One global numbering over (label, hash, key) minus each label's first
    position; no window ever holds a whole class in one task.
    """
    hashed = keys.withColumn("_h", key_fraction(key, seed))
    numbered = global_row_number(hashed, [F.col(label), F.col("_h"), F.col(key)], "_g")
    starts = numbered.groupBy(label).agg(
        F.min("_g").alias("_start"), F.count(F.lit(1)).alias("class_size")
    )
    return numbered.join(F.broadcast(starts), label).select(
        key, label, (F.col("_g") - F.col("_start")).alias("position"), "class_size"
    )


def stratified_folds(keys: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    pos = positions_within(keys, key, label, seed)
    return pos.select(key, label, F.pmod(F.col("position"), F.lit(k)).cast("int").alias("fold"))


def stratified_split(
    keys: DataFrame, key: str, label: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    pos = positions_within(keys, key, label, seed)
    cut = F.round(F.col("class_size") * fraction)
    return pos.select(
        key, label, F.when(F.col("position") < cut, "valid").otherwise("train").alias("split")
    )
