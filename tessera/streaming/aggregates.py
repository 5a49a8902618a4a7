"""Restartable streaming aggregates with Structured Streaming.

Each job reads newly arrived Parquet files from a source folder, keeps its
running totals in Spark's state store, and records progress in a
checkpoint folder, so a stopped job resumes without losing or counting a
row twice.  After every micro-batch the complete, current result replaces
the sink table, which readers can query at any time.  No watermark is set:
a late row always counts toward its own day, and the state holds one row
per group, not per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.timeparse import epoch_date, parse_epoch_text
from tessera.plans.clicks import click_rates
from tessera.sources.tables import SCHEMAS


def _write_complete(result: DataFrame, sink_path: str, checkpoint: str, name: str) -> StreamingQuery:
    def replace_sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    return (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_sink)
        .queryName(name)
        .start()
    )


def daily_comment_counts(comments: DataFrame) -> DataFrame:
    """Per UTC day of the epoch text: comment count and score sum (works on batch or stream)."""
    day = epoch_date(parse_epoch_text("created_utc"))
    return (
        comments.filter(day.isNotNull())
        .groupBy(day.alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("score_sum"),
        )
    )


def start_comment_days(
    spark: SparkSession, source_dir: str, checkpoint: str, sink_path: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Start the per-day comment stream over Parquet files arriving in ``source_dir``."""
    stream = (
        spark.readStream.schema(SCHEMAS["comments"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return _write_complete(daily_comment_counts(stream), sink_path, checkpoint, "comment_days")


def start_site_click_rates(
    spark: SparkSession, source_dir: str, impressions: DataFrame, checkpoint: str, sink_path: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the click-rate stream: served rows as they arrive, joined to the static impressions."""
    served = (
        spark.readStream.schema(SCHEMAS["served_articles"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return _write_complete(click_rates(served, impressions), sink_path, checkpoint, "site_click_rates")
