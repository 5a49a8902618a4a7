"""Statistics over long (group, value) tables: exact quantiles, densities, tests.

Exact quantiles come from one range-partitioned order of counted values
rather than from an aggregate that buffers every value of a group, so a
group holding a third of all rows is still sorted by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import global_cumsum


def exact_quantiles(long: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``group`` (non-null values).

    Returns one row per group with ``n`` and a column ``q<i>`` per requested
    quantile.  Equal values are counted first, so one value that most rows have
    is one row of the ordering.  Its positions end at the running count minus
    the group's start.
    """
    counts = long.filter(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("rows"))
    through = global_cumsum(counts, [F.col(group), F.col("_v")], ["rows"])
    groups = through.groupBy(group).agg(F.min(F.col("cum_rows") - F.col("rows")).alias("_start"), F.sum("rows").alias("n"))
    pos = through.join(groups, group).withColumn("_last", F.col("cum_rows") - F.col("_start") - 1)
    pos = pos.withColumn("_first", F.col("_last") - F.col("rows") + 1)
    aggs = []
    for i, q in enumerate(qs):
        h = (F.col("n") - 1) * q
        lo = F.floor(h)
        frac = h - lo
        at_lo = F.max(F.when(lo.between(F.col("_first"), F.col("_last")), F.col("_v")))
        above = F.least(lo + 1, F.col("n") - 1)
        at_hi = F.max(F.when(above.between(F.col("_first"), F.col("_last")), F.col("_v")))
        aggs.append((at_lo, at_hi, F.max(frac), i))
    grouped = pos.groupBy(group).agg(
        F.first("n").alias("n"),
        *[a.alias(f"_lo{i}") for a, _, _, i in aggs],
        *[b.alias(f"_hi{i}") for _, b, _, i in aggs],
        *[f.alias(f"_f{i}") for _, _, f, i in aggs],
    )
    return grouped.select(
        group, "n",
        *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(f"q{i}")
          for i in range(len(qs))],
    )


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    One aggregate computes all pairs; a zero variance or fewer than two rows
    gives null instead of an error.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_pop(x, y).alias(f"c{i}"),
            F.var_pop(x).alias(f"vx{i}"),
            F.var_pop(y).alias(f"vy{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"vx{i}") * F.col(f"vy{i}"))
        corr = F.when(
            (F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0),
            F.col(f"c{i}") / denom,
        )
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(f"n{i}").alias("n_pairs"), corr.alias("corr")))
    return wide.select(F.inline(F.array(*rows)))


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray]:
    """Row count and X'X over complete rows: a d-by-d result, safe to collect."""
    complete = df.filter(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"g{i}_{j}"))
    row = complete.agg(*aggs).first()
    d = len(cols)
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"g{i}_{j}"] or 0.0
            g[i, j] = g[j, i] = v
    return int(row["n"]), g


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (Lentz's method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 <= 0 or d2 <= 0 or not math.isfinite(f):
        return float("nan") if f is None or not math.isfinite(f) else 1.0
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@F.pandas_udf(T.DoubleType())
def f_pvalue(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = []
    for fv, a, b in zip(f, d1, d2):
        out.append(None if pd.isna(fv) else f_upper_tail(float(fv), float(a), float(b)))
    return pd.Series(out, dtype="float64")


def anova_f(long: DataFrame, feature: str, value: str, label: str) -> DataFrame:
    """One-way ANOVA F statistic and p-value of ``value`` across ``label`` classes, per feature."""
    per_class = long.filter(F.col(value).isNotNull()).groupBy(feature, label).agg(
        F.count(F.lit(1)).alias("nk"), F.avg(value).alias("mk"), F.var_pop(value).alias("vk")
    )
    per_feat = per_class.groupBy(feature).agg(
        F.sum("nk").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("nk") * F.col("mk")).alias("s"),
        F.sum(F.col("nk") * F.col("mk") ** 2).alias("b"),
        F.sum(F.col("nk") * F.col("vk")).alias("within"),
    )
    between = F.greatest(F.col("b") - F.col("s") ** 2 / F.col("n"), F.lit(0.0))
    within = F.col("within")
    ok = (F.col("k") >= 2) & (within > 0) & (F.col("n") > F.col("k"))
    f = F.when(ok, (between / (F.col("k") - 1)) / (within / (F.col("n") - F.col("k"))))
    out = per_feat.select(feature, F.col("n").cast("long").alias("n"), "k", f.alias("f_stat"))
    return out.withColumn(
        "p_value",
        F.when(F.col("f_stat").isNotNull(), f_pvalue("f_stat", F.col("k") - 1, F.col("n") - F.col("k"))),
    )


def kernel_density(values: DataFrame, col: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth s * n^(-1/5).

    The grid is a fixed number of points, so broadcasting it is safe; each
    grid point's sum over values is a partial aggregate.
    """
    x = values.select(F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    st = x.agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_lo"),
               F.max("_x").alias("_hi")).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    grid = values.sparkSession.range(points).select(F.col("id").cast("int").alias("grid_index")).crossJoin(F.broadcast(st))
    grid = grid.withColumn(
        "_g", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("grid_index") / (points - 1)
    ).select("grid_index", "_g", "_n", "_h")
    z = (F.col("_g") - F.col("_x")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    return x.crossJoin(F.broadcast(grid)).groupBy("grid_index").agg(
        F.first("_g").alias("x"), (F.sum(phi) / (F.first("_n") * F.first("_h"))).alias("density")
    )


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _grid_point(low: str, high: str, index: str, points: int) -> Column:
    return F.col(low) + (F.col(high) - F.col(low)) * F.col(index) / (points - 1)


def grouped_density(df: DataFrame, col: str, by: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of ``col`` within each group, on one even grid over the values of all groups.

    A group's bandwidth is s * n^(-1/5).  Groups with fewer than two different values have no rows.
    """
    x = df.select(by, F.col(col).cast("double").alias("_x")).filter(_finite("_x"))
    groups = x.groupBy(F.col(by).alias("_by")).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
    ).filter(F.col("_lo") < F.col("_hi")).select("_by", "_n", (F.col("_s") * F.pow("_n", F.lit(-0.2))).alias("_h"))
    ends = x.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("grid_index")).crossJoin(F.broadcast(ends))
    grid = grid.select("grid_index", _grid_point("_lo", "_hi", "grid_index", points).alias("_g"))
    z = (F.col("_g") - F.col("_x")) / F.col("_h")
    sums = x.join(groups, F.col(by).eqNullSafe(F.col("_by"))).crossJoin(F.broadcast(grid)).groupBy(by, "grid_index").agg(
        F.first("_g").alias(col),
        (F.sum(F.exp(-0.5 * z * z)) / (math.sqrt(2 * math.pi) * F.first("_n") * F.first("_h"))).alias("density"),
    )
    return sums.withColumn("density", F.when(F.col("density") < 1e-300, 0.0).otherwise(F.col("density")))


def plane_density(df: DataFrame, x: str, y: str, points: int = 50) -> DataFrame:
    """Two-dimensional Gaussian kernel density on an even grid, with bandwidths s * n^(-1/6).

    Each task multiplies the kernel weights of its rows and sends on one sum for each grid point.
    """
    rows = df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).filter(_finite("_x") & _finite("_y"))
    st = rows.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}{c}") for c in ["_x", "_y"]
                                                  for name, f in [("s", F.stddev_samp), ("lo", F.min), ("hi", F.max)]]).first()
    varied = st.n > 1 and st.lo_x < st.hi_x and st.lo_y < st.hi_y
    width_x, width_y = (s * st.n ** (-1 / 6) if varied else 1.0 for s in (st.s_x, st.s_y))
    grid_x, grid_y = (np.linspace(lo, hi, points) if varied else np.zeros(points) for lo, hi in [(st.lo_x, st.hi_x), (st.lo_y, st.hi_y)])

    def sum_kernels(batches):
        total = np.zeros((points, points))
        for b in batches:
            near_x = np.exp(-0.5 * ((grid_x - b["_x"].to_numpy()[:, None]) / width_x) ** 2)
            near_y = np.exp(-0.5 * ((grid_y - b["_y"].to_numpy()[:, None]) / width_y) ** 2)
            total += near_x.T @ near_y
        yield pd.DataFrame({"x_index": np.repeat(np.arange(points), points), "y_index": np.tile(np.arange(points), points),
                            "total": total.ravel()})

    sums = rows.filter(F.lit(varied)).mapInPandas(sum_kernels, "x_index int, y_index int, total double")
    density = F.sum("total") / (2 * math.pi * st.n * width_x * width_y) if varied else F.sum("total")
    out = sums.filter(F.lit(varied)).groupBy("x_index", "y_index").agg(density.alias("density"))
    ends = [F.lit(v).cast("double").alias(n) for n, v in [("_x0", st.lo_x), ("_x1", st.hi_x), ("_y0", st.lo_y), ("_y1", st.hi_y)]]
    return out.select("*", *ends).select(
        "x_index", "y_index", _grid_point("_x0", "_x1", "x_index", points).alias(x),
        _grid_point("_y0", "_y1", "y_index", points).alias(y),
        F.when(F.col("density") < 1e-300, 0.0).otherwise(F.col("density")).alias("density"),
    )


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = 30) -> DataFrame:
    """Point counts per hexagonal cell; each point goes to the nearer centre of two offset lattices."""
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    b = pts.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"))
    sx = F.greatest((F.col("x1") - F.col("x0")) / gridsize, F.lit(1e-12))
    sy = F.greatest((F.col("y1") - F.col("y0")) / gridsize, F.lit(1e-12)) * math.sqrt(3)
    uv = pts.crossJoin(F.broadcast(b)).select(
        ((F.col(x) - F.col("x0")) / sx).alias("u"), ((F.col(y) - F.col("y0")) / sy).alias("v"),
        "x0", "y0", sx.alias("sx"), sy.alias("sy"),
    )
    i1, j1 = F.round("u"), F.round("v")
    i2, j2 = F.floor("u") + 0.5, F.floor("v") + 0.5
    first = ((F.col("u") - i1) ** 2 + 3 * (F.col("v") - j1) ** 2) <= ((F.col("u") - i2) ** 2 + 3 * (F.col("v") - j2) ** 2)
    cells = uv.select(F.when(first, i1).otherwise(i2).alias("ci"), F.when(first, j1).otherwise(j2).alias("cj"),
                      "x0", "y0", "sx", "sy")
    return cells.groupBy("ci", "cj").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.col("x0") + F.col("ci") * F.col("sx")).alias(f"center_{x}"),
        F.first(F.col("y0") + F.col("cj") * F.col("sy")).alias(f"center_{y}"),
    ).drop("ci", "cj")


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per group: n, interpolated quartiles, whiskers at the furthest values within 1.5 IQR, outliers."""
    vals = df.select(by, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy(by, "_v").agg(F.count(F.lit(1)).alias("rows"))
    q = exact_quantiles(vals, by, "_v", [0.25, 0.5, 0.75]).select(
        by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    j = counts.join(q, by)
    agg = j.groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("q1") - 1.5 * iqr, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("q3") + 1.5 * iqr, F.col("_v"))).alias("whisker_high"),
    )
    out = j.join(agg.select(by, "whisker_low", "whisker_high"), by).groupBy(by).agg(
        F.sum(F.when((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high")), F.col("rows")).otherwise(0)).alias(
            "n_outliers"))
    return agg.join(out, by)
