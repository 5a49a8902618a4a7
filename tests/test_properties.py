"""Properties of queries whose output is an estimate, a model or a fuzzy match."""

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from tessera.plans import authorship, comments, loans, sessions


def _dp(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_approx_distinct_authors_within_five_percent(spark, sf_dir):
    approx = {r[0]: r[1] for r in comments.approx_daily_distinct_authors(spark, sf_dir).collect()}
    df = comments.comments(spark, sf_dir)
    from tessera.functions.timeparse import epoch_date, parse_epoch_text

    exact = df.groupBy(epoch_date(parse_epoch_text("created_utc")).alias("d")).agg(
        F.count_distinct("author").alias("n")).filter(F.col("d").isNotNull()).collect()
    assert {r["d"] for r in exact} == set(approx)
    for r in exact:
        assert abs(approx[r["d"]] - r["n"]) <= 0.05 * r["n"]


def test_score_quantiles_are_observed_scores(spark, sf_dir):
    rows = comments.approx_score_quantiles(spark, sf_dir).collect()
    scores = {(r[0], r[1]) for r in comments.comments(spark, sf_dir).select("community", "score").distinct().collect()}
    for r in rows:
        for v in (r["p50"], r["p90"], r["p99"]):
            assert (r["community"], v) in scores


def test_results_do_not_change_under_repartitioning(spark, sf_dir):
    a = sorted(sessions.visitor_log_revenue(spark, sf_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(sessions.visitor_log_revenue(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


ODD = os.path.join(DATA_ROOT, "odd")


@pytest.mark.parametrize("fn", [
    comments.comment_overview, comments.daily_comment_trends, comments.unique_comment_rows,
    sessions.session_flatten, sessions.visitor_log_revenue, sessions.session_json_keys,
    loans.loan_profile, loans.loan_features, loans.income_roc,
     authorship.authorship_tokens, authorship.style_features,
])
def test_queries_run_on_odd_rows(spark, fn):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    assert fn(spark, ODD).count() >= 0


def test_global_row_number_is_consistent_after_shuffles(spark):
    from tessera.operators.ordering import global_row_number

    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13).groupBy("k").count()
    numbered = global_row_number(df, [F.col("k")], "pos").collect()
    assert sorted(r["pos"] for r in numbered) == list(range(1, 5001))
    assert all(r["pos"] == r["k"] + 1 for r in numbered)
