"""Analytics over a monthly forum comment dump.

The dump is large (hundreds of millions of lines a month), dirty, and read
once per job.  Every query here is a single declarative plan: projections
and filters reach the Parquet scan, the sentiment lexicon is a literal map
evaluated inside whole-stage code generation, and aggregations combine
partially before the shuffle, so hot authors or threads never put a large
group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import letter_runs, map_literal
from tessera.functions.timeparse import epoch_date, parse_epoch_text
from tessera.operators.graphs import forest_roots
from tessera.session import scratch_path
from tessera.sources.tables import read_table

TEXT_FIELDS = [
    "author", "body", "author_flair_css_class", "author_flair_text", "link_id", "parent_id",
]

# Sentiment lexicon: polarity of each word.
POLARITY = {
    "good": 1.0, "great": 1.0, "best": 1.0, "love": 1.0, "nice": 1.0, "awesome": 1.0,
    "happy": 1.0, "lovely": 1.0, "fine": 1.0,
    "bad": -1.0, "worst": -1.0, "hate": -1.0, "awful": -1.0, "terrible": -1.0, "sad": -1.0,
    "wrong": -1.0, "broken": -1.0, "poor": -1.0,
}
# Words of the lexicon that are fully subjective; the rest count one half.
STRONG_WORDS = ["best", "worst", "awesome", "awful", "terrible", "love", "hate", "lovely"]
NEGATORS = ["not", "never"]
NEGATION_FACTOR = -0.5


def comments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comments")


# ---------------------------------------------------------------- ingest

def project_comments(df: DataFrame) -> DataFrame:
    """The ten analysed fields: commas and line feeds stripped from text, epoch parsed."""
    epoch = parse_epoch_text("created_utc")
    return df.select(
        *[F.translate(c, ",\n", "").alias(c) for c in ["author", "body"]],
        epoch.alias("created_utc"),
        "controversiality",
        "edited",
        *[F.translate(c, ",\n", "").alias(c) for c in TEXT_FIELDS[2:]],
        "score",
        epoch_date(epoch).alias("created_date"),
    )


def comment_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Project the dump, save it as a table and quarantine unparseable epochs.

    Both tables are written to the shared scratch folder, so the saved
    table also cuts the lineage for the jobs that read it.
    """
    raw = comments(spark, base)
    bad = raw.filter(parse_epoch_text("created_utc").isNull())
    bad.write.mode("overwrite").option(
        "path", scratch_path(spark, "comment_quarantine")
    ).saveAsTable("comment_quarantine")
    project_comments(raw).write.mode("overwrite").option(
        "path", scratch_path(spark, "comment_ingest")
    ).saveAsTable("comment_ingest")
    return spark.table("comment_ingest")


COMMENT_INGEST_SQL = """
SELECT replace(replace(author, ',', ''), chr(10), '') AS author,
       replace(replace(body, ',', ''), chr(10), '') AS body,
       CASE WHEN regexp_full_match(trim(created_utc), '-?[0-9]+')
            THEN TRY_CAST(trim(created_utc) AS BIGINT) END AS created_utc,
       controversiality, edited,
       replace(replace(author_flair_css_class, ',', ''), chr(10), '') AS author_flair_css_class,
       replace(replace(author_flair_text, ',', ''), chr(10), '') AS author_flair_text,
       replace(replace(link_id, ',', ''), chr(10), '') AS link_id,
       replace(replace(parent_id, ',', ''), chr(10), '') AS parent_id,
       score,
       CAST(to_timestamp(CASE WHEN regexp_full_match(trim(created_utc), '-?[0-9]+')
            THEN TRY_CAST(trim(created_utc) AS BIGINT) END) AT TIME ZONE 'UTC' AS DATE) AS created_date
FROM comments
"""


# -------------------------------------------------------------- profiles

def comment_overview(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile: volume, distinct authors, threads and parents, score range."""
    df = comments(spark, base)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("author").alias("n_authors"),
        F.count_distinct("link_id").alias("n_links"),
        F.count_distinct("parent_id").alias("n_parents"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.count_if(~F.trim("created_utc").rlike(r"^-?[0-9]+$")).alias("n_bad_epoch"),
    )


COMMENT_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT author) AS n_authors,
       count(DISTINCT link_id) AS n_links, count(DISTINCT parent_id) AS n_parents,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       count(*) FILTER (WHERE NOT regexp_full_match(trim(created_utc), '-?[0-9]+')) AS n_bad_epoch
FROM comments
"""

VALUE_COUNT_FIELDS = [
    "controversiality", "edited", "author_flair_css_class", "author_flair_text",
    "link_id", "parent_id",
]


def comment_field_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every value of the categorical fields; null is its own value.

    One scan unpivots all fields; counts combine map-side before the shuffle.
    """
    df = comments(spark, base).select(
        *[F.col(c).cast("string").alias(c) for c in VALUE_COUNT_FIELDS]
    )
    long = df.unpivot([], VALUE_COUNT_FIELDS, "field", "value")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


COMMENT_FIELD_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM comments GROUP BY 2"
    for c in VALUE_COUNT_FIELDS
)


# ------------------------------------------------------------- sentiment

def sentiment_columns(tokens: str = "_tokens") -> tuple:
    """(polarity, subjectivity) from a token array column, with negation.

    Tokens are lower-cased runs of letters.  A lexicon word right after a
    negator has its polarity multiplied by -0.5.  Both scores are the mean
    over lexicon words, and 0 when the text has none.  The tokens must be a
    column, not an expression: the lambda reads the previous token, and an
    expression there would be re-evaluated for every element.
    """
    toks = F.col(tokens)
    pol = map_literal(POLARITY)
    subj = map_literal({w: (1.0 if w in STRONG_WORDS else 0.5) for w in POLARITY})
    hits = F.filter(
        F.transform(
            toks,
            lambda t, i: F.struct(
                (
                    F.try_element_at(pol, t)
                    * F.when(F.get(toks, i - 1).isin(*NEGATORS), NEGATION_FACTOR).otherwise(1.0)
                ).alias("p"),
                F.try_element_at(subj, t).alias("s"),
            ),
        ),
        lambda h: h["s"].isNotNull(),
    )
    n = F.size(hits)
    polarity = F.when(n > 0, F.aggregate(hits, F.lit(0.0), lambda a, h: a + h["p"]) / n)
    subjectivity = F.when(n > 0, F.aggregate(hits, F.lit(0.0), lambda a, h: a + h["s"]) / n)
    return F.coalesce(polarity, F.lit(0.0)), F.coalesce(subjectivity, F.lit(0.0))


def with_sentiment(df: DataFrame, body: str = "body") -> DataFrame:
    polarity, subjectivity = sentiment_columns("_tokens")
    return (
        df.withColumn("_tokens", letter_runs(body))
        .withColumn("polarity", polarity)
        .withColumn("subjectivity", subjectivity)
        .drop("_tokens")
    )


def comment_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Polarity and subjectivity of every comment, repeated rows kept."""
    return with_sentiment(comments(spark, base).select("id", "body")).select(
        "id", "polarity", "subjectivity"
    )


def sentiment_sql(extra: str = "") -> str:
    """DuckDB statement of the sentiment scores, carrying ``extra`` columns."""
    words = ", ".join(f"'{w}'" for w in POLARITY)
    pos = ", ".join(f"'{w}'" for w, v in POLARITY.items() if v > 0)
    strong = ", ".join(f"'{w}'" for w in STRONG_WORDS)
    return f"""
WITH tok AS (
  SELECT id{extra}, regexp_extract_all(lower(body), '\\p{{L}}+') AS t FROM comments
), hits AS (
  SELECT id{extra},
    list_filter(list_transform(t, lambda x, i: CASE WHEN x IN ({words}) THEN
      [CASE WHEN x IN ({pos}) THEN 1.0 ELSE -1.0 END
        * CASE WHEN i > 1 AND t[i - 1] IN ('not', 'never') THEN -0.5 ELSE 1.0 END,
       CASE WHEN x IN ({strong}) THEN 1.0 ELSE 0.5 END] END), lambda h: h IS NOT NULL) AS h
  FROM tok
)
SELECT id{extra},
  CASE WHEN len(h) > 0 THEN list_sum(list_transform(h, lambda v: v[1])) / len(h) ELSE 0.0 END AS polarity,
  CASE WHEN len(h) > 0 THEN list_sum(list_transform(h, lambda v: v[2])) / len(h) ELSE 0.0 END AS subjectivity
FROM hits
"""


COMMENT_SENTIMENT_SQL = sentiment_sql()


def daily_comment_trends(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: volume, mean score, mean polarity and subjectivity."""
    df = with_sentiment(comments(spark, base).select("created_utc", "score", "body"))
    return (
        df.groupBy(epoch_date(parse_epoch_text("created_utc")).alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.avg("score").alias("mean_score"),
            F.avg("polarity").alias("mean_polarity"),
            F.avg("subjectivity").alias("mean_subjectivity"),
        )
        .orderBy(F.col("created_date").asc_nulls_first())
    )


DAILY_COMMENT_TRENDS_SQL = f"""
WITH s AS ({sentiment_sql(", created_utc, score")})
SELECT CAST(to_timestamp(CASE WHEN regexp_full_match(trim(created_utc), '-?[0-9]+')
            THEN TRY_CAST(trim(created_utc) AS BIGINT) END) AT TIME ZONE 'UTC' AS DATE) AS created_date,
       count(*) AS n_comments, avg(score) AS mean_score,
       avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity
FROM s GROUP BY 1
"""


def author_activity_table(df: DataFrame) -> DataFrame:
    return with_sentiment(df.select("author", "score", "body")).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.avg("score").alias("mean_score"),
        F.avg("polarity").alias("mean_polarity"),
        F.avg("subjectivity").alias("mean_subjectivity"),
    )


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per author: comment count, mean score, mean polarity and subjectivity."""
    return author_activity_table(comments(spark, base))


AUTHOR_ACTIVITY_SQL = f"""
WITH s AS ({sentiment_sql(", author, score")})
SELECT author, count(*) AS n_comments, avg(score) AS mean_score,
       avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity
FROM s GROUP BY author
"""

RANKED_MEASURES = ["mean_score", "mean_polarity", "mean_subjectivity"]


def author_rankings(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k authors with the highest and lowest value of each per-author mean.

    The rank filter over a window is planned as a group limit, so each
    partition keeps only its best k rows per (measure, direction) before the
    shuffle; the final sort sees a few hundred rows whatever the author count.
    """
    acts = author_activity_table(comments(spark, base))
    long = acts.unpivot(["author"], RANKED_MEASURES, "measure", "value").filter(
        F.col("value").isNotNull()
    )
    both = long.withColumn(
        "direction", F.explode(F.array(F.lit("highest"), F.lit("lowest")))
    )
    key = F.when(F.col("direction") == "highest", -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("measure", "direction").orderBy(key, F.col("author"))
    return (
        both.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("measure", "direction", F.col("rank").cast("int"), "author", "value")
    )


AUTHOR_RANKINGS_SQL = f"""
WITH a AS ({AUTHOR_ACTIVITY_SQL}),
l AS (
  SELECT author, 'mean_score' AS measure, mean_score AS value FROM a
  UNION ALL SELECT author, 'mean_polarity', mean_polarity FROM a
  UNION ALL SELECT author, 'mean_subjectivity', mean_subjectivity FROM a
), d AS (
  SELECT *, 'highest' AS direction, -value AS k FROM l WHERE value IS NOT NULL
  UNION ALL SELECT *, 'lowest', value FROM l WHERE value IS NOT NULL
), r AS (
  SELECT measure, direction, CAST(row_number() OVER (PARTITION BY measure, direction
         ORDER BY k, author) AS INTEGER) AS rank, author, value FROM d
)
SELECT * FROM r WHERE rank <= 20
"""


def top_scored_comments(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k highest-scoring comments (a distributed top-k, then a rank)."""
    top = (
        comments(spark, base)
        .filter(F.col("score").isNotNull())
        .select("id", "author", "link_id", "score")
        .orderBy(F.col("score").desc(), F.col("id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("score").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "author", "link_id", "score"
    )


TOP_SCORED_COMMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, author, link_id, score
FROM comments WHERE score IS NOT NULL ORDER BY score DESC, id LIMIT 10
"""


def thread_best_comments(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct comment tied at its thread's highest score.

    The per-thread maximum is a partial aggregate; joining it back on
    (thread, score) spreads a hot thread's rows over many partitions.
    """
    df = comments(spark, base).filter(
        F.col("score").isNotNull() & F.col("link_id").isNotNull()
    ).select("link_id", "id", "author", "score")
    best = df.groupBy("link_id").agg(F.max("score").alias("score"))
    return df.join(best, ["link_id", "score"], "left_semi").select(
        "link_id", "id", "author", "score"
    ).distinct()


THREAD_BEST_COMMENTS_SQL = """
SELECT DISTINCT c.link_id, c.id, c.author, c.score FROM comments c
JOIN (SELECT link_id, max(score) AS m FROM comments WHERE score IS NOT NULL GROUP BY link_id) b
  ON c.link_id = b.link_id AND c.score = b.m
"""


def approx_daily_distinct_authors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC day (1% target error)."""
    df = comments(spark, base)
    day = epoch_date(parse_epoch_text("created_utc"))
    return (
        df.filter(day.isNotNull())
        .groupBy(day.alias("created_date"))
        .agg(F.approx_count_distinct("author", rsd).cast("double").alias("approx_authors"))
    )


def approx_score_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of score per community.

    ``percentile_approx`` keeps a mergeable sketch per group, so a community
    holding a third of all rows is summarised without sorting its rows in one task.
    """
    df = comments(spark, base).filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("community").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "community", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


COMMENT_COLUMNS = [
    "id", "author", "body", "created_utc", "controversiality", "edited",
    "author_flair_css_class", "author_flair_text", "link_id", "parent_id", "score", "community",
]


def unique_comment_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose full row occurs exactly once; every copy of a repeat is removed."""
    df = comments(spark, base)
    return (
        df.groupBy(*COMMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") == 1)
        .select(*COMMENT_COLUMNS)
    )


UNIQUE_COMMENT_ROWS_SQL = f"""
SELECT {', '.join(COMMENT_COLUMNS)} FROM comments
GROUP BY ALL HAVING count(*) = 1
"""


# ------------------------------------------------------- conversations

def conversation_trees(spark: SparkSession, base: str) -> DataFrame:
    """Size, depth and number of authors of every conversation: a comment that answers no other, and all replies below it."""
    rows = comments(spark, base)
    first = rows.groupBy("id").agg(F.min("parent_id").alias("parent_id"))
    answered = F.when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 1_000_000))
    placed = forest_roots(first.select("id", answered.alias("parent")), "id", "parent")
    sizes = placed.groupBy("root").agg(F.count(F.lit(1)).alias("n_comments"), F.max("depth").alias("max_depth"))
    authors = rows.where("author != '[deleted]'").select("id", "author").join(placed, "id").groupBy("root").agg(F.count_distinct("author").alias("n_authors"))
    return sizes.join(authors, "root", "left").select(
        F.col("root").alias("root_id"), "n_comments", "max_depth", F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors")
    )


CONVERSATION_TREES_SQL = """
WITH RECURSIVE c AS (SELECT id, min(parent_id) AS parent_id FROM comments GROUP BY id),
t AS (
  SELECT id, id AS root_id, 0 AS depth FROM c WHERE parent_id NOT IN (SELECT 't1_' || id FROM c)
  UNION ALL
  SELECT c.id, t.root_id, t.depth + 1 FROM c JOIN t ON c.parent_id = 't1_' || t.id
)
SELECT root_id, count(DISTINCT id) AS n_comments, max(depth) AS max_depth,
       count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS n_authors
FROM t JOIN comments USING (id) GROUP BY root_id
"""
