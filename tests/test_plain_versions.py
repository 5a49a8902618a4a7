"""Reports on sessions and loans against plain calculations over all rows."""

import json
import math
import os
from collections import Counter

import numpy as np
import pytest

from tessera.operators import stats
from tessera.plans import loans, sessions

JSON_COLUMNS = ["device", "geo_network", "totals", "traffic_source"]


def parsed(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_every_json_key_is_counted(spark, sf_dir):
    keys, bad = Counter(), Counter()
    for row in sessions.sessions(spark, sf_dir).select(JSON_COLUMNS).collect():
        for column in JSON_COLUMNS:
            value = parsed(row[column])
            bad[column] += value is None
            for key, inner in (value or {}).items():
                keys[column, key] += 1
                keys.update((column, f"{key}.{k}") for k in (inner if isinstance(inner, dict) else ()))
    got = {(r.column, r.key_path): (r.n_rows, r.n_bad) for r in sessions.session_json_keys(spark, sf_dir).collect()}
    assert got == {k: (n, bad[k[0]]) for k, n in keys.items()} and any("." in k for _, k in got)


def test_the_first_rule_that_fits_names_the_bucket(spark, sf_dir):
    def bucket(value, column):
        for kind, pattern, name in sessions.TRAFFIC_RULES[column]:
            if value is not None and (value.lower() == pattern if kind == "exact" else pattern in value.lower()):
                return name
        return "others"

    rows = sessions.traffic_source_buckets(spark, sf_dir).collect()
    names = {"browser_bucket": "device_browser", "ad_content_bucket": "trafficSource_adContent", "source_bucket": "trafficSource_source"}
    assert len(rows) == sessions.sessions(spark, sf_dir).count()
    for r in rows:
        assert all(r[b] == bucket(r[c], c) for b, c in names.items())
    assert all(len({r[b] for r in rows}) > 1 for b in names)


def test_points_go_to_the_nearest_hexagon(spark):
    rng = np.random.default_rng(1)
    # The last point has the largest x. It lies on a centre, so it isn't as close to two.
    points = np.r_[rng.random((500, 2)) * [40, 7], [[0, 0], [45, 0]]]
    df = spark.createDataFrame([*map(tuple, points.tolist()), (None, 1.0)], "x double, y double")
    cells = {(r.center_x, r.center_y): r.n for r in stats.hexbin(df, "x", "y", 10).collect()}
    low, high = points.min(0), points.max(0)
    step = (high - low) / 10 * [1, math.sqrt(3)]
    centres = np.array([(i + h, j + h) for h in (0, 0.5) for i in range(-1, 12) for j in range(-1, 8)]) * step + low
    away = (((points[:, None] - centres) / step) ** 2 @ [1, 3]).argmin(1)
    expected = Counter(map(tuple, centres[away].round(9).tolist()))
    assert Counter({tuple(np.round(k, 9).tolist()): n for k, n in cells.items()}) == expected


def matrix(spark, sf_dir, columns):
    return np.array(loans.loans(spark, sf_dir).select(columns).dropna().collect(), float)


def test_variance_inflation_by_regression(spark, sf_dir):
    x = matrix(spark, sf_dir, loans.VIF_COLUMNS)
    for i, r in enumerate(loans.loan_term_vif(spark, sf_dir).collect()):
        others = np.delete(x, i, 1)
        rest = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        assert (r.column, r.n) == (loans.VIF_COLUMNS[i], len(x))
        assert r.vif == pytest.approx((x[:, i] ** 2).sum() / (rest**2).sum(), rel=1e-6)


def test_columns_close_to_a_kept_one_are_rejected(spark, sf_dir):
    for threshold in (0.9, 0.3):
        kept = []
        for r in loans.correlated_rejections(spark, sf_dir, threshold).collect():
            close = [k for k in kept if abs(np.corrcoef(matrix(spark, sf_dir, [k, r.column]).T)[0, 1]) > threshold]
            assert (r.rejected, r.with_column) == (bool(close), close[0] if close else None)
            kept += [] if close else [r.column]
    assert len(kept) < len(loans.CORR_COLUMNS)
