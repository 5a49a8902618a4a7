"""Kernel densities against their formula, summed with NumPy."""

import math

import numpy as np
import pytest

from tessera.operators import stats

ROWS = [("a", 1.0, 5.0), ("a", 2.0, 3.0), ("a", 2.0, 3.0), ("b", 9.0, 1.0), ("b", 4.0, 8.0), ("c", 7.0, None),
        ("d", 3.0, 2.0), ("d", 3.0, 2.5), ("b", None, 1.0), ("b", float("nan"), 1.0)]


def _kernel(grid, values, width):
    return np.exp(-0.5 * ((grid[:, None] - values) / width) ** 2) / math.sqrt(2 * math.pi)


def test_density_of_each_group(spark):
    df = spark.createDataFrame(ROWS, "k string, x double, y double")
    got = {(r.k, r.grid_index): (r.x, r.density) for r in stats.grouped_density(df, "x", "k", 5).collect()}
    grid = np.linspace(1, 9, 5)
    assert {k for k, _ in got} == {"a", "b"}
    for k, values in [("a", np.array([1.0, 2.0, 2.0])), ("b", np.array([9.0, 4.0]))]:
        width = values.std(ddof=1) * len(values) ** -0.2
        for i, d in enumerate(_kernel(grid, values, width).sum(axis=1) / (len(values) * width)):
            assert got[k, i] == pytest.approx((grid[i], d), rel=1e-9)


def test_density_in_the_plane(spark):
    df = spark.createDataFrame(ROWS, "k string, x double, y double")
    got = {(r.x_index, r.y_index): tuple(r[2:]) for r in stats.plane_density(df, "x", "y", 4).collect()}
    pairs = np.array([r[1:] for r in ROWS if None not in r and not math.isnan(r[1])])
    n, (wx, wy) = len(pairs), pairs.std(axis=0, ddof=1) * len(pairs) ** (-1 / 6)
    gx, gy = (np.linspace(c.min(), c.max(), 4) for c in pairs.T)
    expected = _kernel(gx, pairs[:, 0], wx) @ _kernel(gy, pairs[:, 1], wy).T / (n * wx * wy)
    assert len(got) == 16
    assert all(got[i, j] == pytest.approx((gx[i], gy[j], expected[i, j]), rel=1e-9) for i, j in got)


@pytest.mark.parametrize("rows", [[], [("a", 1.0, 2.0)], [("a", 1.0, 2.0), ("a", 1.0, 3.0)]])
def test_no_density_without_spread(spark, rows):
    df = spark.createDataFrame(rows, "k string, x double, y double")
    assert stats.plane_density(df, "x", "y").count() == stats.grouped_density(df, "x", "k").count() == 0
