"""Feature selection against plain calculations."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import selection, stats
from tessera.plans import loans


def test_upper_tails_equal_closed_forms():
    for x in (1e-9, 0.3, 1.0, 2.5, 7.0, 40.0, 300.0):
        assert selection.gamma_upper(0.5, x) == pytest.approx(math.erfc(math.sqrt(x)), rel=1e-10)
        assert selection.gamma_upper(1, x) == pytest.approx(math.exp(-x), rel=1e-10)
        assert selection.gamma_upper(3, x) == pytest.approx(math.exp(-x) * (1 + x + x * x / 2), rel=1e-10)
        assert stats.f_upper_tail(x, 2, 9) == pytest.approx((1 + 2 * x / 9) ** -4.5, rel=1e-10)
    assert selection.gamma_upper(2, 0) == 1


def plain_chi_squared(rows, columns):
    labelled = [r for r in rows if r.approved is not None]
    share = {c: n / len(labelled) for c, n in Counter(r.approved for r in labelled).items()}
    out = {}
    for column in columns:
        for level in {r[column] for r in labelled} - {None}:
            own = [r.approved for r in labelled if r[column] == level]
            out[column, level] = len(own), sum((own.count(c) - len(own) * s) ** 2 / (len(own) * s) for c, s in share.items())
    return out


def test_levels_rank_by_chi_squared(spark, sf_dir):
    got = loans.loan_chi_squared_levels(spark, sf_dir).orderBy("rank").collect()
    expected = plain_chi_squared(loans.loans(spark, sf_dir).collect(), loans.CHI_SQUARED_COLUMNS)
    assert {(r.attribute, r.level) for r in got} == set(expected)
    for r in got:
        assert (r.n_rows, r.chi2) == (expected[r.attribute, r.level][0], pytest.approx(expected[r.attribute, r.level][1], abs=1e-9))
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.chi2 / 2)), abs=1e-12)
    assert [(r["rank"], r.selected) for r in got] == [(i + 1, i < 5) for i in range(len(got))]
    order = [(-round(r.chi2, 9), r.attribute, r.level) for r in got]
    assert order == sorted(order)


def test_chi_squared_of_three_labels_and_of_one(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("a", 1), ("b", 2), ("b", 0), (None, 1), ("c", None)], "x string, y int")
    got = {r.level: r for r in selection.chi_squared_levels(df, ["x"], "y").collect()}
    assert set(got) == {"a", "b"} and got["a"].chi2 == pytest.approx(0 + 0.5 ** 2 / 1.5 + 0.5)
    assert got["a"].p_value == pytest.approx(math.exp(-got["a"].chi2 / 2))
    alone = selection.chi_squared_levels(df.where("y = 1"), ["x"], "y").collect()
    assert [(r.n_rows, r.chi2, r.p_value, r["rank"]) for r in alone] == [(2, None, None, 1)]
    assert selection.chi_squared_levels(df.limit(0), ["x"], "y").count() == 0


def test_f_ranks_equal_plain_calculation(spark, sf_dir):
    rows = loans.loans(spark, sf_dir).where("approved is not null").collect()
    for r in loans.loan_kbest_features(spark, sf_dir).collect():
        groups = [np.array([x[r.feature] for x in rows if x.approved == c and x[r.feature] is not None], float) for c in (0, 1)]
        everything = np.concatenate(groups)
        between = sum(len(g) * (g.mean() - everything.mean()) ** 2 for g in groups)
        within = sum(((g - g.mean()) ** 2).sum() for g in groups)
        assert (r.n, r.f_stat) == (len(everything), pytest.approx(between / within * (len(everything) - 2), rel=1e-6))


def plain_elimination(x, y):
    """Kept columns and coefficients for every size, by least squares on standardised values."""
    mean, scale, left, out = x.mean(0), x.std(0), list(range(x.shape[1])), []
    while left:
        z = np.c_[np.ones(len(x)), ((x - mean) / scale)[:, left]]
        weights = np.linalg.lstsq(z, y, rcond=None)[0]
        out.append((list(left), lambda new, left=tuple(left), w=weights: np.c_[np.ones(len(new)), ((new - mean) / scale)[:, left]] @ w))
        left.pop(int(np.argmin(np.abs(weights[1:]))))
    return out


def test_elimination_without_enough_rows(spark):
    df = spark.range(12).select(F.col("id").cast("double").alias("a"), F.lit(3.0).alias("b"), (F.col("id") * 2).alias("y"), (F.col("id") % 2).alias("fold"))
    for rows in (df, df.limit(0)):
        got = selection.elimination_by_folds(rows, ["a", "b"], "y", "fold")
        assert [(n, error, chosen) for n, _, error, chosen in got] == [(2, None, False), (1, None, False)]
    assert selection.elimination_by_folds(df, ["a", "b"], "y", "fold", least=5)[1][1:] == (["a"], pytest.approx(0, abs=1e-6), True)
