"""Web-shop sessions with JSON columns: flattening, revenue and split checks.

Each JSON column is parsed once, with ``from_json`` against a declared
struct, so absent keys and unparseable text become null and a key name
appearing inside a value never counts as a key.  Per-visitor work is a
partial-then-final hash aggregate, which keeps one very frequent visitor
from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timeparse import epoch_calendar
from tessera.operators.encoding import label_encode
from tessera.operators.profiling import column_profile, missing_report, value_counts
from tessera.sources.tables import read_table

# Keys read from each JSON column, in output order.  (table column, prefix, keys)
JSON_KEYS = [
    ("device", "device", ["browser", "operatingSystem", "isMobile", "deviceCategory"]),
    ("geo_network", "geoNetwork", [
        "continent", "subContinent", "country", "region", "metro", "city", "networkDomain"]),
    ("totals", "totals", [
        "visits", "hits", "pageviews", "bounces", "newVisits", "transactionRevenue"]),
    ("traffic_source", "trafficSource", [
        "source", "medium", "campaign", "keyword", "adContent", "referralPath", "isTrueDirect"]),
]
AD_CLICK_KEYS = ["page", "slot", "gclId", "adNetworkType", "isVideoAd"]
JSON_COLUMNS = [c for c, _, _ in JSON_KEYS]

FLAT_COLUMNS = [f"{p}_{k}" for _, p, keys in JSON_KEYS for k in keys] + [
    f"trafficSource_adwordsClickInfo_{k}" for k in AD_CLICK_KEYS
]

NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def sessions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sessions")


def _struct_schema(col: str, keys: list[str]) -> str:
    fields = [f"`{k}` string" for k in keys]
    if col == "traffic_source":
        fields.append(
            "`adwordsClickInfo` struct<" + ", ".join(f"`{k}`: string" for k in AD_CLICK_KEYS) + ">"
        )
    return ", ".join(fields)


def flatten_sessions(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns and one text column per known key; each JSON column is parsed once.

    Text that is not one JSON object gives null for all its keys.
    """
    keep = keep or ["session_id", "full_visitor_id", "split"]
    parsed, fields = [], []
    for col, prefix, keys in JSON_KEYS:
        whole = F.ltrim(F.col(col)).startswith("{") & F.rtrim(F.col(col)).endswith("}")
        parsed.append(F.when(whole, F.from_json(F.col(col), _struct_schema(col, keys))).alias(f"_{col}"))
        fields += [F.col(f"_{col}")[k].alias(f"{prefix}_{k}") for k in keys]
        if col == "traffic_source":
            ad = F.col(f"_{col}")["adwordsClickInfo"]
            fields += [ad[k].alias(f"trafficSource_adwordsClickInfo_{k}") for k in AD_CLICK_KEYS]
    return df.select(*keep, *parsed).select(*keep, *fields)


def session_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One flat row per session with a text column per known JSON key."""
    return flatten_sessions(sessions(spark, base))


def revenue_value(c: str | Column = "totals_transactionRevenue") -> Column:
    """Revenue of a session: numeric text, else 0; negative counts as 0."""
    v = F.col(c) if isinstance(c, str) else c
    num = F.when(v.rlike(NUMBER_TEXT), F.trim(v).try_cast("double"))
    return F.greatest(F.coalesce(num, F.lit(0.0)), F.lit(0.0))


def _revenue_rows(df: DataFrame) -> DataFrame:
    totals = F.from_json(F.col("totals"), "transactionRevenue string")
    return df.select(
        "full_visitor_id", "split", revenue_value(totals["transactionRevenue"]).alias("revenue")
    )


def visitor_revenue_table(df: DataFrame) -> DataFrame:
    """Per visitor of the given rows: sessions, revenue sessions, total and ln total."""
    return (
        _revenue_rows(df)
        .groupBy("full_visitor_id")
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.count_if(F.col("revenue") > 0).alias("n_revenue_sessions"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn(
            "log_revenue",
            F.when(F.col("total_revenue") > 0, F.ln("total_revenue")).otherwise(F.lit(0.0)),
        )
    )


def visitor_log_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Per training visitor: sessions, revenue sessions, revenue and its natural log."""
    return visitor_revenue_table(sessions(spark, base).filter(F.col("split") == "train"))


_DUCK_REVENUE = (
    "greatest(coalesce(CASE WHEN regexp_matches(json_extract_string(totals, '$.transactionRevenue'),"
    " '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')"
    " THEN TRY_CAST(trim(json_extract_string(totals, '$.transactionRevenue')) AS DOUBLE) END, 0), 0)"
)

VISITOR_LOG_REVENUE_SQL = f"""
WITH r AS (
  SELECT full_visitor_id,
         CASE WHEN TRY_CAST(totals AS JSON) IS NULL THEN 0.0 ELSE {_DUCK_REVENUE} END AS revenue
  FROM sessions WHERE split = 'train'
)
SELECT full_visitor_id, count(*) AS n_sessions, count(*) FILTER (WHERE revenue > 0) AS n_revenue_sessions,
       sum(revenue) AS total_revenue,
       CASE WHEN sum(revenue) > 0 THEN ln(sum(revenue)) ELSE 0 END AS log_revenue
FROM r GROUP BY full_visitor_id
"""


def session_json_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every key, top-level and one level nested, of the four JSON columns.

    Each column is parsed once into a variant; keys are exploded from it and
    from object-valued entries.  n_bad counts rows whose text is not an object.
    """
    df = sessions(spark, base)
    parts = []
    for col in JSON_COLUMNS:
        parts.append(
            df.select(F.lit(col).alias("column"), F.try_parse_json(F.col(col)).alias("v"))
        )
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    keyed = spark.sql(
        """
        SELECT column, is_obj, k.key AS key, k.value AS val
        FROM (SELECT column, v, coalesce(schema_of_variant(v) LIKE 'OBJECT%', false) AS is_obj
              FROM {t})
        LEFT JOIN LATERAL variant_explode_outer(CASE WHEN is_obj THEN v END) k
        """,
        t=allv,
    )
    bad = keyed.filter(~F.col("is_obj")).groupBy("column").agg(F.count(F.lit(1)).alias("n_bad"))
    top = keyed.filter(F.col("key").isNotNull())
    nested = spark.sql(
        """
        SELECT p.column, concat(p.key, '.', n.key) AS key_path
        FROM {t} p, LATERAL variant_explode(p.val) n
        WHERE schema_of_variant(p.val) LIKE 'OBJECT%'
        """,
        t=top,
    )
    paths = top.select("column", F.col("key").alias("key_path")).unionByName(nested)
    counts = paths.groupBy("column", "key_path").agg(F.count(F.lit(1)).alias("n_rows"))
    cols = spark.createDataFrame([(c,) for c in JSON_COLUMNS], "column string")
    bad_all = cols.join(bad, "column", "left").select(
        "column", F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad")
    )
    return counts.join(F.broadcast(bad_all), "column").select("column", "key_path", "n_rows", "n_bad")


def session_calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Weekday (Monday 0), day, month, hour, minute and second of the start time in UTC."""
    return sessions(spark, base).select("session_id", *epoch_calendar("visit_start_time"))


SESSION_CALENDAR_FEATURES_SQL = """
SELECT session_id, CAST(isodow(t) - 1 AS INTEGER) AS weekday, CAST(day(t) AS INTEGER) AS day,
       CAST(month(t) AS INTEGER) AS month, CAST(hour(t) AS INTEGER) AS hour,
       CAST(minute(t) AS INTEGER) AS minute, CAST(second(t) AS INTEGER) AS second
FROM (SELECT session_id, to_timestamp(visit_start_time) AT TIME ZONE 'UTC' AS t FROM sessions)
"""

CROSSES = [
    ("source_country", "trafficSource_source", "geoNetwork_country"),
    ("browser_category", "device_browser", "device_deviceCategory"),
    ("browser_os", "device_browser", "device_operatingSystem"),
    ("category_channel", "device_deviceCategory", "channel_grouping"),
    ("browser_channel", "device_browser", "channel_grouping"),
    ("os_channel", "device_operatingSystem", "channel_grouping"),
    ("content_source", "trafficSource_adContent", "source_country"),
    ("medium_source", "trafficSource_medium", "source_country"),
]


def with_crosses(flat: DataFrame) -> DataFrame:
    """Add the named a_b interaction columns; null when either side is null."""
    out = flat
    for name, a, b in CROSSES:
        out = out.withColumn(name, F.concat(F.col(a), F.lit("_"), F.col(b)))
    return out


def session_crosses(spark: SparkSession, base: str) -> DataFrame:
    """The eight interaction columns of every session."""
    flat = flatten_sessions(sessions(spark, base), ["session_id", "channel_grouping"])
    return with_crosses(flat).select("session_id", *[n for n, _, _ in CROSSES])


def revenue_sparsity(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and visitors per split, and how many of them have revenue."""
    per_visitor = (
        _revenue_rows(sessions(spark, base))
        .groupBy("split", "full_visitor_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("revenue") > 0).alias("n_rev"),
            F.sum("revenue").alias("total"),
        )
    )
    train = F.col("split") == "train"
    test = F.col("split") == "test"
    return per_visitor.agg(
        F.coalesce(F.sum(F.when(train, F.col("n"))), F.lit(0)).alias("n_train_sessions"),
        F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias("n_test_sessions"),
        F.coalesce(F.sum(F.when(train, F.col("n_rev"))), F.lit(0)).alias("n_revenue_sessions"),
        F.count_if(train).alias("n_train_visitors"),
        F.count_if(test).alias("n_test_visitors"),
        F.count_if(train & (F.col("total") > 0)).alias("n_revenue_visitors"),
    )


REVENUE_SPARSITY_SQL = f"""
WITH r AS (
  SELECT full_visitor_id, split,
         CASE WHEN TRY_CAST(totals AS JSON) IS NULL THEN 0.0 ELSE {_DUCK_REVENUE} END AS revenue
  FROM sessions
), v AS (SELECT split, full_visitor_id, sum(revenue) AS total FROM r GROUP BY ALL)
SELECT (SELECT count(*) FROM r WHERE split = 'train') AS n_train_sessions,
       (SELECT count(*) FROM r WHERE split = 'test') AS n_test_sessions,
       (SELECT count(*) FROM r WHERE split = 'train' AND revenue > 0) AS n_revenue_sessions,
       (SELECT count(*) FROM v WHERE split = 'train') AS n_train_visitors,
       (SELECT count(*) FROM v WHERE split = 'test') AS n_test_visitors,
       (SELECT count(*) FROM v WHERE split = 'train' AND total > 0) AS n_revenue_visitors
"""


def visitor_split_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of the train and test visitor sets, their intersection, differences and union."""
    per = (
        sessions(spark, base)
        .groupBy("full_visitor_id")
        .agg(
            F.bool_or(F.col("split") == "train").alias("tr"),
            F.bool_or(F.col("split") == "test").alias("te"),
        )
        .filter(F.col("tr") | F.col("te"))
    )
    return per.agg(
        F.count_if("tr").alias("n_train"),
        F.count_if("te").alias("n_test"),
        F.count_if(F.col("tr") & F.col("te")).alias("n_both"),
        F.count_if(F.col("tr") & ~F.col("te")).alias("n_train_only"),
        F.count_if(~F.col("tr") & F.col("te")).alias("n_test_only"),
        F.count(F.lit(1)).alias("n_union"),
    )


VISITOR_SPLIT_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT full_visitor_id FROM sessions WHERE split = 'train'),
     b AS (SELECT DISTINCT full_visitor_id FROM sessions WHERE split = 'test')
SELECT (SELECT count(*) FROM a) AS n_train, (SELECT count(*) FROM b) AS n_test,
       (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS n_both,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS n_train_only,
       (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS n_test_only,
       (SELECT count(*) FROM (SELECT * FROM a UNION SELECT * FROM b)) AS n_union
"""

COMPARED_ATTRIBUTES = [
    "channel_grouping", "device_browser", "device_deviceCategory", "device_operatingSystem",
    "geoNetwork_country", "trafficSource_source",
]


def split_level_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Level counts of key attributes side by side for train and test."""
    flat = flatten_sessions(sessions(spark, base), ["split", "channel_grouping"])
    long = flat.select("split", *COMPARED_ATTRIBUTES).unpivot(
        ["split"], COMPARED_ATTRIBUTES, "attribute", "value"
    )
    agg = long.groupBy("attribute", "value").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    return agg.withColumn(
        "only_in",
        F.when(F.col("n_test") == 0, "train").when(F.col("n_train") == 0, "test"),
    )


FLAT_OUTPUT = ["session_id", "full_visitor_id", "split"] + FLAT_COLUMNS


def session_missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and share of every flattened session column."""
    return missing_report(session_flatten(spark, base), FLAT_OUTPUT)


PROFILED = FLAT_COLUMNS + ["channel_grouping", "social_engagement_type"]


def _profile(spark: SparkSession, base: str) -> DataFrame:
    flat = flatten_sessions(
        sessions(spark, base), ["channel_grouping", "social_engagement_type"]
    )
    return column_profile(flat, PROFILED)


def uninformative_columns(spark: SparkSession, base: str, max_missing: float = 0.7) -> DataFrame:
    """Flag constant or mostly missing columns, the ones to drop before modelling."""
    p = _profile(spark, base)
    share = F.col("n_missing") / F.col("n_rows")
    return p.select(
        "column", "n_distinct", share.alias("missing_share"),
        (F.col("n_distinct") <= 1).alias("constant"),
        ((F.col("n_distinct") <= 1) | (share > max_missing)).alias("drop"),
    )


def encoding_plan(spark: SparkSession, base: str, max_one_hot: int = 15) -> DataFrame:
    """Per column: numeric, one-hot (at most ``max_one_hot`` levels) or label encoding."""
    p = _profile(spark, base)
    return p.select(
        "column", F.col("n_distinct").alias("n_levels"),
        F.when(F.col("all_numeric"), "numeric")
        .when(F.col("n_distinct") <= max_one_hot, "one_hot")
        .otherwise("label").alias("kind"),
    )


def session_level_codes(spark: SparkSession, base: str) -> DataFrame:
    """Label codes of browser, country and channel, fitted over train and test together."""
    flat = flatten_sessions(sessions(spark, base), ["session_id", "channel_grouping"]).select(
        "session_id", "device_browser", "geoNetwork_country", "channel_grouping"
    )
    out = label_encode(flat, "device_browser", name="browser_code")
    out = label_encode(out, "geoNetwork_country", name="country_code")
    out = label_encode(out, "channel_grouping", name="channel_code")
    return out.select("session_id", "browser_code", "country_code", "channel_code")


# Ordered bucketing rules: (column, [(kind, pattern, bucket)]).  kind is
# 'exact' or 'contains' on the lower-cased value; bucket None keeps the value.
TRAFFIC_RULES = {
    "device_browser": [
        ("contains", "chrome", "chrome"), ("contains", "safari", "safari"),
        ("contains", "firefox", "firefox"), ("contains", "edge", "edge"),
        ("contains", "explorer", "internet explorer"), ("contains", "opera", "opera"),
        ("contains", "android", "android"), ("contains", "samsung", "samsung"),
        ("contains", "orbit", "orbit"), ("contains", "sextant", "sextant"),
    ],
    "trafficSource_adContent": [
        ("exact", "(not set)", "not set"), ("contains", "google", "google"),
        ("contains", "ad", "ad"), ("contains", "free", "free"), ("contains", "sale", "sale"),
    ],
    "trafficSource_source": [
        ("contains", "google", "google"), ("contains", "youtube", "youtube"),
        ("contains", "facebook", "facebook"), ("contains", "reddit", "reddit"),
        ("contains", "(direct)", "direct"), ("contains", "mail", "mail"),
        ("contains", "finder", "finder"), ("contains", "clips", "clips"),
        ("contains", "partner", "partner"), ("contains", "dfa", "dfa"),
    ],
}


def bucket_by_rules(col: str, rules, default: str = "others") -> Column:
    """First matching rule wins, on the lower-cased value; otherwise ``default``."""
    v = F.lower(F.col(col))
    expr = None
    for kind, pattern, bucket in rules:
        cond = (v == pattern) if kind == "exact" else v.contains(pattern)
        target = F.lit(bucket) if bucket is not None else v
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def traffic_source_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Browser, ad content and traffic source mapped to coarse buckets by ordered rules."""
    flat = flatten_sessions(sessions(spark, base), ["session_id"])
    return flat.select(
        "session_id",
        "device_browser",
        bucket_by_rules("device_browser", TRAFFIC_RULES["device_browser"]).alias("browser_bucket"),
        "trafficSource_adContent",
        bucket_by_rules("trafficSource_adContent", TRAFFIC_RULES["trafficSource_adContent"]).alias(
            "ad_content_bucket"),
        "trafficSource_source",
        bucket_by_rules("trafficSource_source", TRAFFIC_RULES["trafficSource_source"]).alias(
            "source_bucket"),
    )


def _duck_flat_sql(keep: str = "session_id, full_visitor_id, split") -> str:
    cols = []
    for col, prefix, keys in JSON_KEYS:
        ok = f"(json_valid({col}) AND json_type({col}) = 'OBJECT')"
        for k in keys:
            cols.append(f"CASE WHEN {ok} THEN json_extract_string({col}, '$.\"{k}\"') END AS {prefix}_{k}")
        if col == "traffic_source":
            for k in AD_CLICK_KEYS:
                cols.append(
                    f"CASE WHEN {ok} THEN json_extract_string({col}, '$.adwordsClickInfo.\"{k}\"') END"
                    f" AS trafficSource_adwordsClickInfo_{k}"
                )
    return f"SELECT {keep}, " + ", ".join(cols) + " FROM sessions"


SESSION_FLATTEN_SQL = _duck_flat_sql()

SESSION_MISSING_REPORT_SQL = "WITH f AS (" + SESSION_FLATTEN_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS n_missing,"
    f" count(*) FILTER (WHERE {c} IS NULL) / count(*) AS share FROM f"
    for c in FLAT_OUTPUT
)

SPLIT_LEVEL_COMPARISON_SQL = (
    "WITH f AS (" + _duck_flat_sql("split, channel_grouping") + "), l AS ("
    + " UNION ALL ".join(f"SELECT split, '{c}' AS attribute, {c} AS value FROM f" for c in COMPARED_ATTRIBUTES)
    + ") SELECT attribute, value, count(*) FILTER (WHERE split = 'train') AS n_train,"
    " count(*) FILTER (WHERE split = 'test') AS n_test,"
    " CASE WHEN count(*) FILTER (WHERE split = 'test') = 0 THEN 'train'"
    " WHEN count(*) FILTER (WHERE split = 'train') = 0 THEN 'test' END AS only_in"
    " FROM l GROUP BY attribute, value"
)

_PROFILE_SQL = (
    "WITH f AS (" + _duck_flat_sql("channel_grouping, social_engagement_type") + "), l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM f" for c in PROFILED)
    + "), p AS (SELECT \"column\", count(DISTINCT value) AS n_distinct,"
    " count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_share,"
    " bool_and(value IS NULL OR regexp_matches(trim(value), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')) AS all_numeric"
    " FROM l GROUP BY \"column\")"
)

UNINFORMATIVE_COLUMNS_SQL = _PROFILE_SQL + (
    " SELECT \"column\", n_distinct, missing_share, n_distinct <= 1 AS constant,"
    " n_distinct <= 1 OR missing_share > 0.7 AS drop FROM p"
)

ENCODING_PLAN_SQL = _PROFILE_SQL + (
    " SELECT \"column\", n_distinct AS n_levels, CASE WHEN all_numeric THEN 'numeric'"
    " WHEN n_distinct <= 15 THEN 'one_hot' ELSE 'label' END AS kind FROM p"
)

SESSION_LEVEL_CODES_SQL = (
    "WITH f AS (" + _duck_flat_sql("session_id, channel_grouping") + ")"
    + "".join(
        f", l_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code"
        f" FROM (SELECT DISTINCT {c} AS v FROM f WHERE {c} IS NOT NULL))"
        for c in ["device_browser", "geoNetwork_country", "channel_grouping"]
    )
    + " SELECT f.session_id,"
    " coalesce(a.code, (SELECT count(*) FROM l_device_browser))::INTEGER AS browser_code,"
    " coalesce(b.code, (SELECT count(*) FROM l_geoNetwork_country))::INTEGER AS country_code,"
    " coalesce(c.code, (SELECT count(*) FROM l_channel_grouping))::INTEGER AS channel_code"
    " FROM f LEFT JOIN l_device_browser a ON f.device_browser = a.v"
    " LEFT JOIN l_geoNetwork_country b ON f.geoNetwork_country = b.v"
    " LEFT JOIN l_channel_grouping c ON f.channel_grouping = c.v"
)

SESSION_CROSSES_SQL = (
    "WITH f AS (" + _duck_flat_sql("session_id, channel_grouping") + "), g AS (SELECT *, "
    "trafficSource_source || '_' || geoNetwork_country AS source_country FROM f) SELECT session_id, source_country, "
    + ", ".join(f"{a} || '_' || {b} AS {n}" for n, a, b in CROSSES[1:])
    + " FROM g"
)


CROSS_PLACES = ("city", "continent", "country", "metro", "networkDomain", "region", "subContinent")
CROSS_SIDES = ("device_browser", "device_deviceCategory", "device_operatingSystem", "trafficSource_source")


def session_cross_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every place of a session crossed with its browser, device, system and traffic source.

    A cross is null when either value is.
    """
    flat = flatten_sessions(sessions(spark, base), ["session_id"])
    return flat.select("session_id", *[
        F.concat(f"geoNetwork_{place}", F.lit("_"), side).alias(f"geoNetwork_{place}_{side}")
        for place in CROSS_PLACES for side in CROSS_SIDES
    ])
