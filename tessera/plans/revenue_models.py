"""Revenue regression on web-shop sessions with MLlib gradient-boosted trees.

Features: every flattened JSON value (numbers parsed, text numbered in
its alphabetical order and by a hash of the whole value), channel, visit number,
UTC calendar fields and the named crosses.  Visitor-level splits come from
a seeded hash of the visitor id, so all sessions of a visitor fall on one
side.
"""

from __future__ import annotations

import json
import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timeparse import epoch_calendar
from tessera.models.features import level_code, level_hash
from tessera.operators import splits
from tessera.plans import sessions as S
from tessera.session import scratch_path

log = logging.getLogger(__name__)

NUMERIC_KEYS = ["totals_visits", "totals_hits", "totals_pageviews", "totals_bounces", "totals_newVisits",
                "trafficSource_adwordsClickInfo_page"]
TEXT_KEYS = [c for c in S.FLAT_COLUMNS if c not in NUMERIC_KEYS and c != "totals_transactionRevenue"]
CROSS_NAMES = [n for n, _, _ in S.CROSSES]
CATEGORICAL = TEXT_KEYS + ["channel_grouping"] + CROSS_NAMES
CALENDAR = ["weekday", "day", "month", "hour", "minute", "second"]


def session_matrix(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """(session_id, full_visitor_id, split, revenue, target, features) for every session."""
    raw = S.sessions(spark, base)
    timed = raw.select("*", *epoch_calendar("visit_start_time", "_at_"))
    calendar = [c for c in timed.columns if c.startswith("_at_")]
    flat = S.flatten_sessions(timed, ["session_id", "full_visitor_id", "split", "channel_grouping", "visit_number", *calendar])
    flat = flat.withColumnsRenamed({c: c.removeprefix("_at_") for c in calendar})
    flat = S.with_crosses(flat)
    flat = flat.withColumn("revenue", S.revenue_value("totals_transactionRevenue")).withColumn(
        "target", F.when(F.col("revenue") > 0, F.ln("revenue")).otherwise(F.lit(0.0))
    )
    for c in NUMERIC_KEYS:
        flat = flat.withColumn(f"{c}_num", F.coalesce(F.trim(c).try_cast("double"), F.lit(0.0)))
    indexed = flat.select("*", *[level_code(c).alias(f"{c}_idx") for c in CATEGORICAL], *[level_hash(c).alias(f"{c}_hash") for c in CATEGORICAL])
    names = [f"{c}_num" for c in NUMERIC_KEYS] + ["visit_number"] + CALENDAR + [f"{c}_{k}" for k in ("idx", "hash") for c in CATEGORICAL]
    vec = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(
        indexed.withColumn("visit_number", F.col("visit_number").cast("double"))
    )
    out = vec.select("session_id", "full_visitor_id", "split", "revenue", "target", "features")
    out = out.withColumn("fold3", F.floor(splits.key_fraction("full_visitor_id", 7) * 3).cast("int"))
    out = out.withColumn("holdout", splits.key_fraction("full_visitor_id", 42) < 0.2)
    return out.cache(), names


#: At one or two buyers in a hundred sessions, a leaf then holds a few of them.
LEAF_SESSIONS = 200


def _gbt(depth: int, rounds: int, step: float = 0.05, label: str = "target", min_rows: int = LEAF_SESSIONS) -> GBTRegressor:
    """Boosted regressor whose leaves hold at least ``min_rows`` sessions.

    Revenue is rare, so small leaves fit noise.
    """
    return GBTRegressor(labelCol=label, featuresCol="features", maxDepth=depth, maxIter=rounds, stepSize=step,
                        seed=42, maxBins=64, minInstancesPerNode=min_rows)


def _train(spark: SparkSession, base: str):
    m, names = session_matrix(spark, base)
    return m, names, m.filter(F.col("split") == "train")


def revenue_iteration_loss(spark: SparkSession, base: str, rounds: int = 50) -> DataFrame:
    """Training and validation RMSE after each boosting round (validation: 20% of visitors)."""
    m, names, train = _train(spark, base)
    fit_rows, valid = train.filter(~F.col("holdout")), train.filter(F.col("holdout"))
    model = _gbt(5, rounds, label="target").fit(fit_rows)
    tr = _eval_each(model, fit_rows)
    va = _eval_each(model, valid)
    return spark.createDataFrame([(i + 1, tr[i], va[i]) for i in range(rounds)],
                                 "round int, train_rmse double, valid_rmse double")


def _eval_each(model, df: DataFrame) -> list[float]:
    losses = model.evaluateEachIteration(df.select(F.col("target").alias("target"), "features"), "squared")
    return [float(x) ** 0.5 for x in losses]


def _importance_model(spark: SparkSession, base: str):
    m, names, train = _train(spark, base)
    fit_rows = train.filter(~F.col("holdout"))
    model = _gbt(5, 50).fit(fit_rows)
    return m, names, train, model


def revenue_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance of every model feature, normalised to one and ranked."""
    _, names, _, model = _importance_model(spark, base)
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    readable = [n[:-4] if n.endswith("_num") else n for n in names]
    rows = sorted(((readable[i], float(imp[i]) / total) for i in range(len(names))), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def revenue_partial_dependence(spark: SparkSession, base: str, points: int = 10) -> DataFrame:
    """Mean prediction as page views sweep a grid from their 5th to 95th percentile."""
    from pyspark.ml.functions import array_to_vector

    m, names, train, model = _importance_model(spark, base)
    slot = names.index("totals_pageviews_num")
    arr = train.select(vector_to_array("features").alias("a"))
    lo, hi = arr.select(F.percentile_approx(F.col("a")[slot], [0.05, 0.95], 10000).alias("q")).first()["q"]
    grid = spark.createDataFrame([(i, lo + (hi - lo) * i / (points - 1)) for i in range(points)],
                                 "grid_index int, value double")
    swept = arr.crossJoin(F.broadcast(grid)).select(
        "grid_index", "value",
        array_to_vector(F.transform("a", lambda x, i: F.when(i == slot, F.col("value")).otherwise(x))).alias("features"),
    )
    return model.transform(swept).groupBy("grid_index", "value").agg(F.avg("prediction").alias("mean_prediction"))


GRID_DEPTHS = [3, 5, 8]
GRID_ROUNDS = [20, 50]


def revenue_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Three visitor folds over a grid of depths and rounds; the best combination is refitted.

    One 50-round fit per depth and fold serves both round counts, since a
    boosted model truncated after 20 rounds is the 20-round model.
    """
    m, names, train = _train(spark, base)
    train = train.cache()

    def run(args):
        depth, fold = args
        model = _gbt(depth, max(GRID_ROUNDS)).fit(train.filter(F.col("fold3") != fold))
        curve = _eval_each(model, train.filter(F.col("fold3") == fold))
        return depth, fold, {r: curve[r - 1] for r in GRID_ROUNDS}

    jobs = [(d, f) for d in GRID_DEPTHS for f in range(3)]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        res = list(pool.map(run, jobs))
    rows = []
    for d in GRID_DEPTHS:
        for r in GRID_ROUNDS:
            fr = [x[2][r] for x in sorted(res, key=lambda x: x[1]) if x[0] == d]
            rows.append((d, r, fr, sum(fr) / len(fr)))
    best = min(rows, key=lambda x: (x[3], x[0], x[1]))
    _gbt(best[0], best[1]).fit(train)
    return spark.createDataFrame([(d, r, fr, mr, (d, r) == (best[0], best[1])) for d, r, fr, mr in rows],
                                 "max_depth int, max_iter int, fold_rmse array<double>, mean_rmse double, best boolean")


def blended_revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean of a shallow boosted model, a deeper one and a forest, per test session."""
    m, names, train = _train(spark, base)
    members = [_gbt(3, 50), _gbt(5, 30),
               RandomForestRegressor(labelCol="target", featuresCol="features", numTrees=30, maxDepth=6, seed=42,
                                     maxBins=64, minInstancesPerNode=LEAF_SESSIONS)]
    with ThreadPoolExecutor(max_workers=len(members)) as pool:
        models = list(pool.map(lambda est: est.fit(train), members))
    test = m.filter(F.col("split") == "test").dropDuplicates(["session_id"]).select("session_id", "features")
    preds = test
    for i, model in enumerate(models):
        preds = model.transform(preds).withColumnRenamed("prediction", f"p{i}")
    cols = [F.col(f"p{i}") for i in range(len(models))]
    return preds.select("session_id", F.array(*cols).alias("members"),
                        (sum(cols[1:], cols[0]) / len(cols)).alias("blend"))


def visitor_revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Predict session revenue, clip at 0, and give ln of the per-visitor sum for every test visitor.

    The session regressor is a hurdle model: a boosted classifier gives the
    probability p that a session buys, and a boosted regressor fitted on
    buying sessions gives the amount A.  The session prediction is A^p - 1,
    whose logarithm is close to p ln A, the estimate that minimises squared
    error on the log scale the forecast is evaluated on.  Reports the RMSE
    on 20% of training visitors held out from the fit, saves both models and
    writes the forecast CSV to the shared scratch folder.
    """
    m, names, train = _train(spark, base)
    fit_rows = train.filter(~F.col("holdout")).withColumn("buys", (F.col("revenue") > 0).cast("double")).cache()
    buyer = (
        GBTClassifier(labelCol="buys", featuresCol="features", maxDepth=3, maxIter=40, stepSize=0.1, seed=42,
                      maxBins=64, minInstancesPerNode=LEAF_SESSIONS // 4)
        .setProbabilityCol("_pb").setRawPredictionCol("_rb").setPredictionCol("_yb")
        .fit(fit_rows)
    )
    buyers = fit_rows.filter(F.col("revenue") > 0)
    amount = _gbt(3, 30, step=0.1, label="revenue", min_rows=5).fit(buyers)

    def per_visitor(rows: DataFrame) -> DataFrame:
        scored = amount.transform(buyer.transform(rows))
        prob = vector_to_array("_pb")[1]
        amt = F.greatest(F.col("prediction"), F.lit(1.0))
        p = scored.withColumn("p", F.greatest(F.exp(prob * F.ln(amt)) - 1.0, F.lit(0.0)))
        return p.groupBy("full_visitor_id").agg(F.sum("p").alias("s")).select(
            "full_visitor_id", F.when(F.col("s") > 0, F.ln("s")).otherwise(F.lit(0.0)).alias("predicted_log_revenue")
        )

    held = per_visitor(train.filter(F.col("holdout")))
    truth = S.visitor_revenue_table(S.sessions(spark, base).filter(F.col("split") == "train"))
    err = held.join(truth, "full_visitor_id").agg(
        F.sqrt(F.avg((F.col("predicted_log_revenue") - F.col("log_revenue")) ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("log_revenue") ** 2)).alias("rmse_zero"),
    ).first()
    log.info("visitor revenue: held-out RMSE %s (predicting 0: %s)", err["rmse"], err["rmse_zero"])
    test_visitors = m.filter(F.col("split") == "test").select("full_visitor_id").distinct()
    out = test_visitors.join(per_visitor(m.filter(F.col("split") == "test")), "full_visitor_id", "left").select(
        "full_visitor_id", F.coalesce("predicted_log_revenue", F.lit(0.0)).alias("predicted_log_revenue")
    ).cache()
    out_dir = scratch_path(spark, "visitor_revenue_forecast")
    buyer.write().overwrite().save(os.path.join(out_dir, "buyer_model"))
    amount.write().overwrite().save(os.path.join(out_dir, "amount_model"))
    out.write.option("header", True).csv(os.path.join(out_dir, "submission"))
    spark.createDataFrame([(json.dumps({"holdout_rmse": err["rmse"], "zero_rmse": err["rmse_zero"]}),)],
                          "value string").write.text(os.path.join(out_dir, "metrics"))
    return out
