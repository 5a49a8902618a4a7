"""Exact deduplication by a 128-bit content hash, confirmed on the bytes.

Texts are compared without ASCII white space. Rows meet by the hash of that
content; where several rows share a hash, the contents themselves are grouped,
so two different texts never count as copies even if their hashes collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, saved
from tessera.sources.tables import read_table


def content(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """Name for every row the row that stands for all equal texts.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row for each input row. The longest original text
    stays, then the smallest id; a null id stays only if no other id has that
    length. Null, empty and blank texts are equal. Of rows that repeat the id of
    the row that stays only one is marked as kept. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"), content(F.col(text_col)).alias("body"))
    hashed = rows.withColumn("hash", content_hash(F.encode("body", "UTF-8")))
    digests = saved(hashed.select("id", "row", "chars", "hash", F.sha2(F.encode("body", "UTF-8"), 256).alias("text_sha256")), "digests")

    # Equal contents collapse in each task before the shuffle, however many copies there are.
    shared = saved(digests.groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    # There may be as many shared hashes as texts, so they are never broadcast.
    contents = hashed.join(shared.hint("merge"), "hash", "left_semi").groupBy("hash", "body").count()
    collided = saved(contents.groupBy("hash").count().where("count > 1").select("hash"), "collisions")

    # The smallest id has the largest complement, so one maximum orders both.
    best = F.max(F.struct("chars", F.bitwise_not(F.col("id").cast("long")).alias("id"), "row")).alias("best")
    groups = lambda part, keys: part.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("group_size"))
    alone = digests.join(collided, "hash", "left_anti")
    told_apart = hashed.join(collided, "hash", "left_semi").withColumn("text_sha256", F.sha2(F.encode("body", "UTF-8"), 256))
    # Saved groups let Spark split the rows of a very common text when they are joined.
    joined = [
        alone.join(saved(groups(alone, ["hash"]), "copy-groups"), "hash").drop("hash"),
        told_apart.join(groups(told_apart, ["hash", "body"]), ["hash", "body"]).drop("hash", "body"),
    ]
    return joined[0].unionByName(joined[1]).select(
        F.col("id").alias(id_col), F.bitwise_not("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Group every document with its exact copies."""
    return exact_copies(read_table(spark, base, "documents"))
