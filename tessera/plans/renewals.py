"""Renewal of customers: the probability of another order within a year, and what it earns the agent.

Orders up to a year before the last one train the model, as it is known who
ordered again.  The same features over all orders then score every customer.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.features import impute_and_assemble
from tessera.operators import evaluation, frames, splits
from tessera.session import scratch_path
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

HORIZON_DAYS = 365
NUMERIC = ["c_acctbal", "days_since_last", "days_since_first", "mean_price"]
PLAIN = ["n_orders", "n_recent"]


def order_history(customers: DataFrame, orders: DataFrame, until: Column) -> DataFrame:
    """Each customer's orders up to ``until``: how many, how many in the last year, how old and how large."""
    age = F.datediff(until, "o_orderdate")
    history = orders.filter(F.col("o_orderdate") <= until).groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(age < HORIZON_DAYS).alias("n_recent"),
        F.min(age).alias("days_since_last"), F.max(age).alias("days_since_first"), F.avg("o_totalprice").alias("mean_price"),
    )
    return customers.select("c_custkey", "c_acctbal").join(history, "c_custkey", "left")


def customer_renewal_incentives(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a customer orders within the next year, and the agent's incentive.

    Reports the AUC on 20% of customers held out from fitting, and writes a CSV (id, renewal, incentives).
    """
    customers = read_table(spark, base, "customer")
    orders = read_table(spark, base, "orders").filter("o_custkey is not null and o_orderdate is not null")
    last = F.lit(orders.agg(F.max("o_orderdate")).first()[0]).cast("timestamp")
    cut = last - F.make_dt_interval(F.lit(HORIZON_DAYS))
    later = orders.filter(F.col("o_orderdate") > cut).select(F.col("o_custkey").alias("c_custkey"), F.lit(1.0).alias("renewed")).distinct()
    past = order_history(customers, orders, cut).join(later, "c_custkey", "left").na.fill(0.0, ["renewed"])
    rows = frames.stack_splits({"past": past, "now": order_history(customers, orders, last)})
    fitted = (F.col("split") == "past") & (splits.key_fraction("c_custkey") >= 0.2)
    matrix, _ = impute_and_assemble(rows, rows.filter(fitted), NUMERIC, PLAIN)
    model = LogisticRegression(labelCol="renewed", regParam=0.01).fit(matrix.filter(fitted))

    def scored(which: Column) -> DataFrame:
        return model.transform(matrix.filter(which)).withColumn("renewal", vector_to_array("probability")[1])

    held_out = scored((F.col("split") == "past") & ~fitted)
    report = {"holdout_auc": evaluation.auc_gini(held_out, "renewed", "renewal").first()["auc"]}
    log.info("customer renewal: %s", report)
    out = frames.incentive_curve(scored(F.col("split") == "now"), "renewal").select(
        "c_custkey", "renewal", F.col("incentive").alias("incentives"))
    folder = scratch_path(spark, "customer_renewal")
    out.withColumnRenamed("c_custkey", "id").write.option("header", True).csv(os.path.join(folder, "incentives"))
    spark.createDataFrame([(json.dumps(report),)], "value string").write.text(os.path.join(folder, "metrics"))
    return out
