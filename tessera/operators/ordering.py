"""Global order without a single-task window.

A window with no partition key runs in one task.  These helpers
range-partition the rows on the order, number or accumulate within each
range, and add the totals of the preceding ranges.  Those totals form one
row per partition, so broadcasting them is safe at any data size.

Range bounds are sampled from the input, and the input order after a
shuffle is not fixed, so two evaluations could split the ranges
differently.  The locally numbered rows are therefore checkpointed once to
the shared scratch folder, and sizes and rows are both read from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_dir


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    # Without a number the shuffle settings decide, so ranges stay small as the data grows.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.withColumn("_part", F.spark_partition_id())


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total ``order``."""
    scratch_dir(df.sparkSession)
    local = _ranged(df, order, partitions).withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_off")).cast("long"))
        .drop("_part", "_local", "_off")
    )


def global_cumsum(
    df: DataFrame, order: Sequence[Column], values: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Add ``cum_<v>`` = running sum of each value column in the total ``order``."""
    ranged = _ranged(df, order, partitions)
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scratch_dir(df.sparkSession)
    local = ranged.select("*", *[F.sum(v).over(w).alias(f"_c_{v}") for v in values]).checkpoint()
    sizes = local.groupBy("_part").agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *[F.coalesce(F.sum(f"_s_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    out = local.join(F.broadcast(offsets), "_part")
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_c_{v}") + F.col(f"_o_{v}"))
    return out.drop("_part", *[f"_c_{v}" for v in values], *[f"_o_{v}" for v in values])


def level_index(df: DataFrame, col: str, name: str = "code", start: int = 0) -> DataFrame:
    """Distinct non-null values of ``col`` with their position in byte order."""
    levels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return global_row_number(levels, [F.col(col)], "_pos").select(
        col, (F.col("_pos") - 1 + start).cast("int").alias(name)
    )
