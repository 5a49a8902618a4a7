"""Random numbers that depend on a key alone, not on row order or partitions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_normals(key: Column, count: Column, deviation: float = 1.0, seed: int = 0) -> Column:
    """An array of ``count`` normal numbers with mean 0, at least one, drawn from the hash of ``key`` and ``seed``."""

    def uniform(i: Column, part: int) -> Column:
        # 53 bits of the hash make a number between 0 and 1, both excluded.
        return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, i, F.lit(part)), 11) + F.lit(0.5)) / F.lit(2.0**53)

    def normal(i: Column) -> Column:
        return F.lit(deviation) * F.sqrt(-2 * F.ln(uniform(i, 0))) * F.cos(2 * math.pi * uniform(i, 1))

    return F.transform(F.sequence(F.lit(1), count), normal)
