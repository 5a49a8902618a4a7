"""Column profiles computed in one scan, whatever the number of columns.

Columns are unpivoted to (column, value) rows and counted by value with a
map-side partial aggregate; every per-column statistic is then an aggregate
over those counts.  No job runs per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, n) for every column and value, null kept as a value."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return (
        as_text.unpivot([], list(cols), "column", "value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, distinct non-null values, missing values and the text kinds."""
    counts = value_counts(df, cols)
    return counts.groupBy("column").agg(
        F.sum("n").alias("n_rows"),
        F.count_if(F.col("value").isNotNull()).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.bool_and(
            F.col("value").isNull() | F.trim(F.col("value")).rlike(DECIMAL_TEXT)
        ).alias("all_numeric"),
    )


def missing_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing count and share per column, from a single aggregate."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    return agg.unpivot(["_n"], list(cols), "column", "n_missing").select(
        "column", "n_missing", F.try_divide(F.col("n_missing"), F.col("_n")).alias("share")
    )


def top_value(counts: DataFrame) -> DataFrame:
    """Most frequent non-null value per column, ties to the smaller value."""
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    return (
        counts.filter(F.col("value").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("column", F.col("value").alias("top_value"), F.col("n").alias("top_count"))
    )


NUMERIC_TYPES = {"double", "float", "integer", "long", "short", "byte", "decimal"}


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: kind, distinct, missing and zero counts, top text value, constant and unique flags.

    One unpivot and one count by value cover every column; numeric columns
    report zeros, text columns their most frequent value (ties to the smaller).
    """
    spark = df.sparkSession
    kinds = {f.name: ("numeric" if f.dataType.typeName() in NUMERIC_TYPES else "text") for f in df.schema.fields}
    counts = value_counts(df, list(kinds))
    kind_table = spark.createDataFrame(list(kinds.items()), "column string, kind string")
    per = counts.join(F.broadcast(kind_table), "column").groupBy("column", "kind").agg(
        F.count_if(F.col("value").isNotNull()).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.coalesce(
            F.sum(F.when((F.col("kind") == "numeric") & (F.col("value").try_cast("double") == 0), F.col("n"))),
            F.lit(0),
        ).alias("n_zeros"),
        F.sum("n").alias("n_rows"),
    )
    tops = top_value(counts.join(F.broadcast(kind_table.filter(F.col("kind") == "text")), "column"))
    return per.join(tops, "column", "left").select(
        "column", "kind", "n_distinct", F.col("n_missing").cast("long"), F.col("n_zeros").cast("long"),
        "top_value", "top_count",
        (F.col("n_distinct") <= 1).alias("constant"),
        (F.col("n_distinct") == F.col("n_rows")).alias("unique"),
    )


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of numeric columns."""
    from tessera.operators.stats import exact_quantiles

    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    moments = long.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, "column", "value", [0.25, 0.5, 0.75]).drop("n")
    return moments.join(qs, "column", "left").select(
        "column", "n", "mean", "std", "min",
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max",
    )
