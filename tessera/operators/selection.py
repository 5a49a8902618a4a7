"""Feature selection: chi-squared ranking of levels and elimination with cross-validation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import global_row_number


def gamma_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function: the share of a gamma distribution of shape ``a`` above ``x``."""
    if x <= 0:
        return 1.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:  # the power series of the lower part converges fast here
        term = total = 1 / a
        n = a
        while term > total * 1e-17:
            n += 1
            term *= x / n
            total += term
        return max(0.0, 1 - front * total)
    # Elsewhere the continued fraction of the upper part, evaluated from the back, does.
    depth, tail = int(60 + 400 / math.sqrt(x)), 0.0
    for n in range(depth, 0, -1):
        tail = n * (n - a) / (x + 2 * n + 1 - a - tail)
    return front / (x + 1 - a - tail)


@F.pandas_udf(T.DoubleType())
def chi_squared_tail(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(s) else gamma_upper(d / 2, s / 2) for s, d in zip(statistic, freedom)], dtype="float64")


def chi_squared_levels(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rank every level of text ``columns`` by how far its ``label`` counts are from those expected.

    Returns ``attribute``, ``level``, ``n_rows``, ``chi2``, ``p_value`` and
    ``rank``. A level is a 0/1 feature, and its expected counts follow the shares
    of the labels among all rows. With a single label there is no statistic.
    Null values are no level; rows without a label are left out.
    """
    rows = df.where(F.col(label).isNotNull())
    counts = rows.unpivot([label], list(columns), "attribute", "level").where("level is not null").groupBy("attribute", "level", label).count()
    levels = counts.groupBy("attribute", "level").agg(
        F.sum("count").alias("n_rows"), F.map_from_entries(F.collect_list(F.struct(label, "count"))).alias("observed")
    )
    labels = rows.groupBy(label).count().agg(F.collect_list(F.struct(F.col(label).alias("label"), "count")).alias("labels"), F.sum("count").alias("total"))

    def gap(found: Column) -> Column:
        expected = F.col("n_rows") * found["count"] / F.col("total")
        return F.pow(F.coalesce(F.col("observed")[found["label"]], F.lit(0)) - expected, 2) / expected

    statistic = F.aggregate(F.transform("labels", gap), F.lit(0.0), lambda total, x: total + x)
    scored = levels.join(F.broadcast(labels)).select(  # a single row of all labels
        "attribute", "level", "n_rows", F.when(F.size("labels") > 1, statistic).alias("chi2"), (F.size("labels") - 1).alias("freedom")
    )
    order = [F.round("chi2", 9).desc_nulls_last(), F.col("attribute"), F.col("level")]
    return global_row_number(scored, order, "rank").select(
        "attribute", "level", "n_rows", "chi2", chi_squared_tail("chi2", "freedom").alias("p_value"), F.col("rank").cast("int").alias("rank")
    )


@dataclass
class LinearFit:
    """A least-squares model: the features it uses and the weights of 1, all features and the target in its error."""

    features: list[str]
    error: np.ndarray


def product_sums(df: DataFrame, columns: Sequence[str], by: str) -> tuple[dict[object, np.ndarray], list[float]]:
    """Sums of the products of 1 and all ``columns``, for each value of ``by``: all that linear models need of the rows.

    Columns are first centred and divided by their deviation over all rows, so
    that the sums stay exact enough. The deviations are returned too.
    """
    spread = df.agg(*[f(c).alias(f"{n}_{c}") for c in columns for n, f in (("mean", F.avg), ("scale", F.stddev_pop))]).first()
    scales = [spread[f"scale_{c}"] or 1.0 for c in columns]
    terms = [F.lit(1.0)] + [(F.col(c) - (spread[f"mean_{c}"] or 0.0)) / scale for c, scale in zip(columns, scales)]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    sums = {}
    for row in df.groupBy(by).agg(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).collect():  # one row for each group
        m = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, row[1:]):
            m[i, j] = m[j, i] = value
        sums[row[0]] = m
    return sums, scales


def eliminate(sums: np.ndarray, features: Sequence[str]) -> list[LinearFit]:
    """Linear models of the last column, each without the least important feature of the one before.

    The least important feature has the smallest coefficient once all are
    standardised, the later one on ties.
    """
    mean = sums[0] / max(sums[0, 0], 1.0)
    spread = sums / max(sums[0, 0], 1.0) - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0.0))
    scale[scale < 1e-9] = np.inf  # a constant column has no effect
    left, fits = list(range(1, len(features) + 1)), []
    while left:
        inverse = 1 / scale[left]
        standardised = np.linalg.lstsq(spread[np.ix_(left, left)] * np.outer(inverse, inverse), spread[left, -1] * inverse, rcond=1e-12)[0]
        error = np.zeros(len(sums))
        error[-1], error[left] = 1.0, -standardised * inverse
        error[0] = -error[1:] @ mean[1:]
        fits.append(LinearFit([features[i - 1] for i in left], error))
        size = np.abs(standardised)
        left.pop(int(np.flatnonzero(size <= size.min() * (1 + 1e-12))[-1]))
    return fits


def elimination_by_folds(df: DataFrame, features: Sequence[str], target: str, fold: str, least: int = 10) -> list[tuple[int, list[str], float | None, bool]]:
    """How many features a linear model of ``target`` needs, and which.

    Every fold is predicted by an elimination on the other folds. Returns for
    each size the features that an elimination on all rows leaves, the mean of
    the folds' root mean squared errors and whether it is the lowest, the
    smaller size on ties. Without two folds of at least ``least`` rows there
    are no errors. Rows need all values. They are read twice, for any number of
    features and folds.
    """
    sums, scales = product_sums(df, [*features, target], fold)
    size = len(features) + 2
    total = sum(sums.values(), np.zeros((size, size)))
    whole = eliminate(total, features)
    errors: list[float | None] = [None] * len(whole)
    if len(sums) > 1 and all(m[0, 0] >= least for m in sums.values()):
        each = [[math.sqrt(max(f.error @ held @ f.error / held[0, 0], 0.0)) for f in eliminate(total - held, features)] for held in sums.values()]
        errors = [scales[-1] * sum(e) / len(e) for e in zip(*each)]
    best = min((i for i, e in enumerate(errors) if e is not None), key=lambda i: (errors[i], -i), default=None)
    return [(len(f.features), f.features, e, i == best) for i, (f, e) in enumerate(zip(whole, errors))]
