"""Loan applications: encodings, seeded splits, profiles, statistics and cut-offs.

All fits (levels, means, deviations, correlations) are aggregates over the
table; only bounded results such as a d-by-d matrix reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import encoding, evaluation, splits, stats
from tessera.operators.profiling import column_summary, profile_table
from tessera.operators.selection import chi_squared_levels
from tessera.sources.tables import SCHEMAS, read_table

LOAN_COLUMNS = [f.strip().split(" ")[0] for f in SCHEMAS["loans"].split(",")]
NUMERIC = {"employer_category2", "monthly_income", "existing_emi", "loan_amount", "loan_period",
           "interest_rate", "emi", "var1", "approved"}
AS_OF = "2027-01-01"
PIVOT_YEAR = 68


def loans(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loans")


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return loans(spark, base).filter(F.col("approved").isNotNull())


# ------------------------------------------------------------- encoders

def loan_label_codes(spark: SparkSession, base: str) -> DataFrame:
    """City and employer codes as 0-based indexes in byte order; null is the last code."""
    df = loans(spark, base).select("id", "city_code", "employer_code")
    out = encoding.label_encode(df, "city_code", name="city_encoded")
    out = encoding.label_encode(out, "employer_code", name="employer_encoded")
    return out.select("id", "city_encoded", "employer_encoded")


def _code_sql(col: str, name: str) -> str:
    return (
        f"coalesce((SELECT code FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM"
        f" (SELECT DISTINCT {col} AS v FROM loans WHERE {col} IS NOT NULL)) l WHERE l.v = loans.{col}),"
        f" (SELECT count(DISTINCT {col}) FROM loans))::INTEGER AS {name}"
    )


LOAN_LABEL_CODES_SQL = (
    f"SELECT id, {_code_sql('city_code', 'city_encoded')}, {_code_sql('employer_code', 'employer_encoded')}"
    " FROM loans"
)

CITY_LEVELS = ["A", "B", "C"]
SOURCE_LEVELS = ["A", "B", "C", "D", "E", "F", "G"]


def one_hot_columns(df: DataFrame) -> DataFrame:
    out = encoding.one_hot(df, "city_category", CITY_LEVELS, "city")
    return encoding.one_hot(out, "source_category", SOURCE_LEVELS, "source")


ONE_HOT_NAMES = [f"city_{x.lower()}" for x in CITY_LEVELS] + [f"source_{x.lower()}" for x in SOURCE_LEVELS]


def loan_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """0/1 columns for every city and source category level."""
    return one_hot_columns(loans(spark, base)).select("id", *ONE_HOT_NAMES)


LOAN_ONE_HOT_SQL = "SELECT id, " + ", ".join(
    [f"coalesce((city_category = '{x}')::INTEGER, 0) AS city_{x.lower()}" for x in CITY_LEVELS]
    + [f"coalesce((source_category = '{x}')::INTEGER, 0) AS source_{x.lower()}" for x in SOURCE_LEVELS]
) + " FROM loans"


def loan_binary_codes(spark: SparkSession, base: str) -> DataFrame:
    """Source as an ordinal from 1 in byte order (null 0), written as bits."""
    df = loans(spark, base).select("id", "source")
    return encoding.binary_encode(df, "source").select("id", "source", "ordinal", "bits")


def employer_collapse(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Keep the k most frequent employer codes; every other code, null included, is 'others'."""
    df = loans(spark, base)
    keep = encoding.most_frequent(df, "employer_code", k)
    return encoding.collapse_levels(df, "employer_code", keep, "employer_group").select(
        "id", "employer_group"
    )


EMPLOYER_COLLAPSE_SQL = """
WITH k AS (SELECT employer_code FROM loans WHERE employer_code IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, employer_code LIMIT 20)
SELECT id, CASE WHEN employer_code IN (SELECT employer_code FROM k) THEN employer_code ELSE 'others' END
       AS employer_group FROM loans
"""


def loan_standardized(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores of income, loan amount and EMI from labelled-row statistics."""
    df = loans(spark, base)
    cols = ["monthly_income", "loan_amount", "emi"]
    out = encoding.standardize(
        df, cols, df.filter(F.col("approved").isNotNull()), ["z_income", "z_loan_amount", "z_emi"]
    )
    return out.select("id", "z_income", "z_loan_amount", "z_emi")


LOAN_STANDARDIZED_SQL = """
WITH s AS (SELECT avg(monthly_income) mi, stddev_pop(monthly_income) si, avg(loan_amount) ml,
  stddev_pop(loan_amount) sl, avg(emi) me, stddev_pop(emi) se FROM loans WHERE approved IS NOT NULL)
SELECT id, CASE WHEN si <> 0 THEN (monthly_income - mi) / si END AS z_income,
       CASE WHEN sl <> 0 THEN (loan_amount - ml) / sl END AS z_loan_amount,
       CASE WHEN se <> 0 THEN (emi - me) / se END AS z_emi FROM loans, s
"""


# --------------------------------------------------------------- splits

def labelled_ids(spark: SparkSession, base: str) -> DataFrame:
    return labelled(spark, base).select("id", "approved").distinct()


def loan_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split of labelled ids by an MD5 hash of the id."""
    return splits.holdout_split(labelled_ids(spark, base).select("id").distinct(), "id", 0.2, 42)


_H_SQL = "(('0x' || substr(md5('42:' || id), 1, 8))::BIGINT)::DOUBLE / 4294967296.0"

LOAN_HOLDOUT_SPLIT_SQL = f"""
SELECT id, CASE WHEN {_H_SQL} < 0.2 THEN 'valid' ELSE 'train' END AS split
FROM (SELECT DISTINCT id FROM loans WHERE approved IS NOT NULL)
"""


def loan_stratified_folds(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five folds per class, dealt round-robin in hash order."""
    return splits.stratified_folds(labelled_ids(spark, base), "id", "approved", k, 42)


LOAN_STRATIFIED_FOLDS_SQL = f"""
SELECT id, approved, CAST((row_number() OVER (PARTITION BY approved ORDER BY {_H_SQL}, id) - 1) % 5 AS INTEGER) AS fold
FROM (SELECT DISTINCT id, approved FROM loans WHERE approved IS NOT NULL)
"""


def loan_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Stratified 80/20 split keeping the class shares of the approval label."""
    return splits.stratified_split(labelled_ids(spark, base), "id", "approved", 0.2, 42)


LOAN_STRATIFIED_SPLIT_SQL = f"""
SELECT id, approved, CASE WHEN row_number() OVER (PARTITION BY approved ORDER BY {_H_SQL}, id) - 1
  < round(0.2 * count(*) OVER (PARTITION BY approved)) THEN 'valid' ELSE 'train' END AS split
FROM (SELECT DISTINCT id, approved FROM loans WHERE approved IS NOT NULL)
"""


def duplicate_loan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Full rows occurring two or more times, with the number of distinct full rows."""
    groups = loans(spark, base).groupBy(*LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    n_distinct = groups.agg(F.count(F.lit(1)).alias("distinct_rows"))
    return groups.filter(F.col("n_copies") >= 2).crossJoin(F.broadcast(n_distinct)).select(
        "id", "n_copies", "distinct_rows"
    )


DUPLICATE_LOAN_ROWS_SQL = f"""
WITH g AS (SELECT id, count(*) AS n_copies FROM loans GROUP BY {', '.join(LOAN_COLUMNS)})
SELECT id, n_copies, (SELECT count(*) FROM g) AS distinct_rows FROM g WHERE n_copies >= 2
"""


# ------------------------------------------------------------- features

def parse_short_date(c: str) -> F.Column:
    """dd/mm/yy with a two-digit year pivot: yy <= 68 is 20yy, else 19yy; invalid is null."""
    pat = r"^(\d{2})/(\d{2})/(\d{2})$"
    yy = F.regexp_extract(F.col(c), pat, 3).try_cast("int")
    year = F.when(yy <= PIVOT_YEAR, yy + 2000).otherwise(yy + 1900)
    ts = F.try_make_timestamp_ntz(
        year, F.regexp_extract(F.col(c), pat, 2).try_cast("int"),
        F.regexp_extract(F.col(c), pat, 1).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(F.col(c).rlike(pat), F.to_date(ts))


def feature_columns(as_of: str = AS_OF) -> list[F.Column]:
    asof = F.to_date(F.lit(as_of))
    return [
        F.datediff(asof, parse_short_date("dob")).alias("age_days"),
        F.datediff(asof, parse_short_date("lead_creation_date")).alias("lead_age_days"),
        F.try_divide(F.col("loan_amount"), F.col("emi")).alias("loan_emi_ratio"),
        F.try_divide(F.col("loan_amount"), F.col("monthly_income")).alias("loan_income_ratio"),
        (F.col("monthly_income") - F.col("existing_emi") - F.col("emi")).alias("savings"),
        F.coalesce((F.col("emi") > F.col("existing_emi")).cast("int"), F.lit(0)).alias("emi_more"),
        F.col("emi").isNull().cast("int").alias("emi_missing"),
    ]


FEATURE_NAMES = ["age_days", "lead_age_days", "loan_emi_ratio", "loan_income_ratio", "savings",
                 "emi_more", "emi_missing"]


def loan_features(spark: SparkSession, base: str) -> DataFrame:
    """Ages, ratios, savings and indicator flags of every application."""
    return loans(spark, base).select("id", *feature_columns())


def _date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d\\d/\\d\\d/\\d\\d') THEN TRY_CAST(make_date("
        f"CASE WHEN substr({c}, 7, 2)::INT <= 68 THEN 2000 ELSE 1900 END + substr({c}, 7, 2)::INT,"
        f" substr({c}, 4, 2)::INT, substr({c}, 1, 2)::INT) AS DATE) END"
    )


LOAN_FEATURES_SQL = f"""
SELECT id, CAST(DATE '2027-01-01' - {_date_sql('dob')} AS INTEGER) AS age_days,
  CAST(DATE '2027-01-01' - {_date_sql('lead_creation_date')} AS INTEGER) AS lead_age_days,
  CASE WHEN emi <> 0 THEN loan_amount / emi END AS loan_emi_ratio,
  CASE WHEN monthly_income <> 0 THEN loan_amount / monthly_income END AS loan_income_ratio,
  monthly_income - existing_emi - emi AS savings,
  coalesce((emi > existing_emi)::INTEGER, 0) AS emi_more, (emi IS NULL)::INTEGER AS emi_missing
FROM loans
"""


# -------------------------------------------------------------- profiles

def loan_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column: kind, distinct, missing values, zeros, top text value and constant/unique flags."""
    return profile_table(loans(spark, base))


def _profile_sql() -> str:
    parts = []
    for c in LOAN_COLUMNS:
        if c in NUMERIC:
            parts.append(
                f"SELECT '{c}' AS \"column\", 'numeric' AS kind, count(DISTINCT {c}) AS n_distinct,"
                f" count(*) FILTER (WHERE {c} IS NULL) AS n_missing, count(*) FILTER (WHERE {c} = 0) AS n_zeros,"
                f" NULL::VARCHAR AS top_value, NULL::BIGINT AS top_count, count(DISTINCT {c}) <= 1 AS constant,"
                f" count(DISTINCT {c}) = count(*) AS \"unique\" FROM loans"
            )
        else:
            parts.append(
                f"SELECT '{c}', 'text', count(DISTINCT {c}), count(*) FILTER (WHERE {c} IS NULL), 0,"
                f" (SELECT {c} FROM loans WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),"
                f" (SELECT count(*) FROM loans WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1),"
                f" count(DISTINCT {c}) <= 1, count(DISTINCT {c}) = count(*) FROM loans"
            )
    return " UNION ALL ".join(parts)


LOAN_PROFILE_SQL = _profile_sql()

SUMMARY_COLUMNS = ["employer_category2", "monthly_income", "existing_emi", "loan_amount", "loan_period",
                   "interest_rate", "emi", "var1", "approved"]


def loan_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of every numeric column."""
    return column_summary(loans(spark, base), SUMMARY_COLUMNS)


LOAN_SUMMARY_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std,"
    f" min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,"
    f" quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max FROM loans"
    for c in SUMMARY_COLUMNS
)

LEVEL_COLUMNS = ["gender", "city_category", "employer_category1", "primary_bank_type", "contacted",
                 "source", "source_category"]


def approval_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Counts and approval rate of labelled loans per level of each categorical column."""
    df = labelled(spark, base).select("approved", *LEVEL_COLUMNS)
    long = df.unpivot(["approved"], LEVEL_COLUMNS, "column", "value")
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("approved") == 1).alias("n_approved")
    ).withColumn("approval_rate", F.col("n_approved") / F.col("n_rows"))


APPROVAL_BY_LEVEL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS n_rows, count(*) FILTER (WHERE approved = 1) AS n_approved,"
    f" count(*) FILTER (WHERE approved = 1) / count(*) AS approval_rate FROM loans WHERE approved IS NOT NULL GROUP BY {c}"
    for c in LEVEL_COLUMNS
)


def loan_pivot_counts(spark: SparkSession, base: str) -> DataFrame:
    """City category against source category, zero-filled, other levels pooled."""
    df = loans(spark, base)
    return df.groupBy("city_category").agg(
        *[F.count_if(F.col("source_category") == lv).alias(lv.lower()) for lv in SOURCE_LEVELS],
        F.count_if(~F.coalesce(F.col("source_category").isin(*SOURCE_LEVELS), F.lit(False))).alias("other"),
    )


LOAN_PIVOT_COUNTS_SQL = "SELECT city_category, " + ", ".join(
    f"count(*) FILTER (WHERE source_category = '{lv}') AS {lv.lower()}" for lv in SOURCE_LEVELS
) + ", count(*) FILTER (WHERE source_category IS NULL OR source_category NOT IN (" + ", ".join(
    f"'{lv}'" for lv in SOURCE_LEVELS) + ")) AS other FROM loans GROUP BY city_category"

CORR_COLUMNS = ["monthly_income", "existing_emi", "loan_amount", "loan_period", "interest_rate", "emi",
                "var1", "employer_category2"]


def loan_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns over pairwise-complete rows."""
    return stats.pair_correlations(loans(spark, base), CORR_COLUMNS)


LOAN_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs,"
    f" CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2"
    f" AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0"
    f" THEN corr({a}, {b}) END AS corr FROM loans"
    for i, a in enumerate(CORR_COLUMNS) for b in CORR_COLUMNS[i + 1:]
)


def correlated_rejections(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Reject a column correlated above the threshold with an earlier kept column.

    The walk is sequential, over the d-by-d correlation matrix only.
    """
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in loan_correlations(spark, base).collect()}
    kept: list[str] = []
    rows = []
    for c in CORR_COLUMNS:
        hit = next((k for k in kept if corr.get((k, c)) is not None and abs(corr[(k, c)]) > threshold), None)
        rows.append((c, hit is not None, hit))
        if hit is None:
            kept.append(c)
    return spark.createDataFrame(rows, "column string, rejected boolean, with_column string")


VIF_COLUMNS = ["loan_amount", "interest_rate", "emi"]


def loan_term_vif(spark: SparkSession, base: str) -> DataFrame:
    """Uncentred variance inflation of loan amount, rate and EMI on complete rows.

    VIF_i = G[i,i] * inv(G)[i,i] with G = X'X, a 3-by-3 aggregate.
    """
    n, g = stats.gram_matrix(loans(spark, base), VIF_COLUMNS)
    rows = []
    try:
        inv = np.linalg.inv(g)
        cond_ok = np.isfinite(inv).all() and np.linalg.cond(g) < 1e12
    except np.linalg.LinAlgError:
        cond_ok = False
    for i, c in enumerate(VIF_COLUMNS):
        vif = float(g[i, i] * inv[i, i]) if cond_ok and n > 0 else None
        rows.append((c, n, vif))
    return spark.createDataFrame(rows, "column string, n bigint, vif double")


KBEST_FEATURES = ["monthly_income", "existing_emi", "loan_amount", "loan_period", "interest_rate", "emi",
                  "var1", "employer_category2"]


def loan_kbest_features(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Rank numeric features by the ANOVA F statistic against approval, with p-values."""
    df = labelled(spark, base).select("approved", *KBEST_FEATURES)
    long = df.unpivot(["approved"], KBEST_FEATURES, "feature", "value")
    f = stats.anova_f(long, "feature", "value", "approved")
    order = spark.createDataFrame(list(enumerate(KBEST_FEATURES)), "pos int, feature string")
    ranked = f.join(F.broadcast(order), "feature")
    w = Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("pos"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "feature", "n", "f_stat", "p_value", "rank", (F.col("rank") <= k).alias("selected")
    )


CHI_SQUARED_COLUMNS = ["gender", "city_category", "employer_category1", "customer_existing_primary_bank_code", "primary_bank_type",
                       "contacted", "source", "source_category"]


def loan_chi_squared_levels(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Rank all levels of the text columns by the chi-squared statistic against approval, with p-values."""
    ranked = chi_squared_levels(loans(spark, base), CHI_SQUARED_COLUMNS, "approved")
    return ranked.withColumn("selected", F.col("rank") <= k)


def emi_formula_error(spark: SparkSession, base: str) -> DataFrame:
    """Error of the stated EMI against the annuity formula."""
    df = loans(spark, base).filter(
        F.col("loan_amount").isNotNull() & F.col("loan_period").isNotNull()
        & F.col("interest_rate").isNotNull() & F.col("emi").isNotNull() & (F.col("interest_rate") > 0)
    )
    r = F.col("interest_rate") / 1200
    m = 12 * F.col("loan_period")
    pred = F.col("loan_amount") * r / (1 - F.pow(1 + r, -m))
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("emi") - pred, 2)).alias("mse")
    ).withColumn("rmse", F.sqrt("mse"))


EMI_FORMULA_ERROR_SQL = """
SELECT count(*) AS n, avg(power(emi - p, 2)) AS mse, sqrt(avg(power(emi - p, 2))) AS rmse FROM (
  SELECT emi, loan_amount * (interest_rate / 1200) / (1 - power(1 + interest_rate / 1200, -12 * loan_period)) AS p
  FROM loans WHERE loan_amount IS NOT NULL AND loan_period IS NOT NULL AND interest_rate IS NOT NULL
   AND emi IS NOT NULL AND interest_rate > 0)
"""


# -------------------------------------------------- income as a score

def income_rows(spark: SparkSession, base: str) -> DataFrame:
    return labelled(spark, base).filter(F.col("monthly_income").isNotNull())


def income_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC of monthly income as a score for approval, one point per distinct income."""
    roc, _ = evaluation.roc_tables(income_rows(spark, base), "approved", "monthly_income")
    return roc


_ROC_SQL = """
WITH c AS (SELECT monthly_income AS t, count(*) FILTER (WHERE approved = 1) AS pos,
                  count(*) FILTER (WHERE approved <> 1) AS neg
           FROM loans WHERE approved IS NOT NULL AND monthly_income IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c),
cum AS (SELECT t, pos, neg, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
        CAST(row_number() OVER (ORDER BY t DESC) AS INTEGER) AS point FROM c),
roc AS (
  SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS tpr, 0.0 AS fpr
  UNION ALL
  SELECT point, t, CASE WHEN P > 0 THEN cp / P END, CASE WHEN N > 0 THEN cn / N END FROM cum, tot)
"""

INCOME_ROC_SQL = _ROC_SQL + "SELECT * FROM roc"


def income_auc_gini(spark: SparkSession, base: str) -> DataFrame:
    """AUC of income for approval (ties half) and the Gini coefficient."""
    return evaluation.auc_gini(income_rows(spark, base), "approved", "monthly_income")


INCOME_AUC_GINI_SQL = _ROC_SQL + """
SELECT P::BIGINT AS n_pos, N::BIGINT AS n_neg,
  CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(neg * (cp - pos / 2.0)) FROM cum) / (P * N) END AS auc,
  CASE WHEN P > 0 AND N > 0 THEN 2 * (SELECT sum(neg * (cp - pos / 2.0)) FROM cum) / (P * N) - 1 END AS gini
FROM tot
"""


def income_balanced_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """The equal-error income cut-off: tpr closest to 1 - fpr, higher cut-off on ties."""
    return evaluation.balanced_threshold(income_roc(spark, base))


INCOME_BALANCED_CUTOFF_SQL = _ROC_SQL + """
SELECT threshold, tpr, fpr FROM roc WHERE threshold IS NOT NULL
ORDER BY abs(tpr - (1 - fpr)), threshold DESC LIMIT 1
"""


def predicted_at_cutoff(spark: SparkSession, base: str) -> DataFrame:
    cut = income_balanced_cutoff(spark, base).select(F.col("threshold").alias("_t"))
    rows = income_rows(spark, base).crossJoin(F.broadcast(cut))
    return rows.withColumn("predicted", (F.col("monthly_income") >= F.col("_t")).cast("int"))


def cutoff_classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support at the balanced income cut-off."""
    return evaluation.classification_report(predicted_at_cutoff(spark, base), "approved", "predicted")


def cutoff_confusion_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Actual against predicted approval at the balanced cut-off, per gender."""
    df = predicted_at_cutoff(spark, base)
    return df.groupBy("gender", F.col("approved").alias("actual"), "predicted").agg(
        F.count(F.lit(1)).alias("n")
    )


CUTOFF_CONFUSION_BY_GENDER_SQL = _ROC_SQL + """
, cut AS (SELECT threshold FROM roc WHERE threshold IS NOT NULL ORDER BY abs(tpr - (1 - fpr)), threshold DESC LIMIT 1)
SELECT gender, approved AS actual, (monthly_income >= (SELECT threshold FROM cut))::INTEGER AS predicted,
       count(*) AS n
FROM loans WHERE approved IS NOT NULL AND monthly_income IS NOT NULL GROUP BY ALL
"""


def income_density(spark: SparkSession, base: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of log monthly income on a fifty-point grid, Scott's bandwidth."""
    x = loans(spark, base).filter(F.col("monthly_income") > 0).select(F.ln("monthly_income").alias("x"))
    return stats.kernel_density(x, "x", points)


INCOME_DENSITY_SQL = """
WITH v AS (SELECT ln(monthly_income) AS x FROM loans WHERE monthly_income > 0),
s AS (SELECT count(*) AS n, stddev_samp(x) * power(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS grid_index, lo + (hi - lo) * i / 49 AS gx, n, h FROM range(50) t(i), s)
SELECT grid_index, gx AS x, sum(exp(-0.5 * power((gx - x) / h, 2)) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY grid_index, gx, n, h
"""


def loan_amount_density_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Kernel density of the loan amount within each source category, on one grid, to compare their shapes."""
    return stats.grouped_density(loans(spark, base), "loan_amount", "source_category")


def loan_amount_emi_density(spark: SparkSession, base: str) -> DataFrame:
    """Where applications concentrate: two-dimensional kernel density of loan amount and EMI."""
    return stats.plane_density(loans(spark, base), "loan_amount", "emi")


def income_emi_hexbin(spark: SparkSession, base: str, gridsize: int = 30) -> DataFrame:
    """Point counts of monthly income against EMI per hexagonal cell, ``gridsize`` cells across."""
    cells = stats.hexbin(loans(spark, base), "monthly_income", "emi", gridsize)
    return cells.select(F.col("center_monthly_income").alias("center_income"), "center_emi", "n")


LOAN_BINARY_CODES_SQL = """
WITH l AS (SELECT v, row_number() OVER (ORDER BY v) AS ordinal FROM (SELECT DISTINCT source AS v FROM loans WHERE source IS NOT NULL)),
w AS (SELECT length(bin((SELECT count(*) FROM l)))::INTEGER AS width),
c AS (SELECT id, source, coalesce(l.ordinal, 0)::INTEGER AS ordinal FROM loans LEFT JOIN l ON loans.source = l.v)
SELECT id, source, ordinal,
       list_transform(range(width), lambda i: substr(lpad(bin(ordinal), width, '0'), i + 1, 1)::INTEGER) AS bits
FROM c, w
"""

CUTOFF_CLASSIFICATION_REPORT_SQL = _ROC_SQL + """
, cut AS (SELECT threshold FROM roc WHERE threshold IS NOT NULL ORDER BY abs(tpr - (1 - fpr)), threshold DESC LIMIT 1),
p AS (SELECT approved AS y, (monthly_income >= (SELECT threshold FROM cut))::INTEGER AS yhat
      FROM loans WHERE approved IS NOT NULL AND monthly_income IS NOT NULL),
cm AS (SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn,
             count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp, count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn FROM p),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM cm),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             s0 + s1 AS n FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'weighted', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
  coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f
"""
