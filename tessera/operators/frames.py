"""General table operators: projections, filters, joins, set operations and summaries.

Each is a lazy ``DataFrame -> DataFrame`` function usable with
``df.transform``; the domain jobs in ``tessera.plans`` compose the same
patterns.  Keys replace row positions everywhere, and ties are broken by
the key so results never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_dir

# ----------------------------------------------------------- projections


def select_features(df: DataFrame, exclude: Sequence[str] = (), types: Sequence[str] | None = None) -> DataFrame:
    """All columns except ``exclude``, optionally only those whose type name is in ``types``, in schema order."""
    keep = [f.name for f in df.schema.fields
            if f.name not in exclude and (types is None or f.dataType.typeName() in types)]
    return df.select(*keep)


def filter_rows(df: DataFrame, equals: Mapping[str, object] | None = None,
                one_of: Mapping[str, Sequence[str]] | None = None,
                between: Mapping[str, tuple] | None = None) -> DataFrame:
    """AND of equalities, case-insensitive membership and inclusive, possibly open, ranges."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == v)
    for c, vals in (one_of or {}).items():
        cond = cond & F.lower(F.col(c)).isin(*[v.lower() for v in vals])
    for c, (lo, hi) in (between or {}).items():
        if lo is not None:
            cond = cond & (F.col(c) >= lo)
        if hi is not None:
            cond = cond & (F.col(c) <= hi)
    return df.filter(cond)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(cols))


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.na.fill(dict(values))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse text to double; text that is not a number becomes null (NaN and infinities too)."""
    out = df
    for c in cols:
        v = F.trim(F.col(c).cast("string")).try_cast("double")
        out = out.withColumn(c, F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v))
    return out


def indicator_flags(df: DataFrame, greater: Mapping[str, tuple[str, str]] = {},
                    missing: Mapping[str, str] = {}) -> DataFrame:
    """0/1 flags: name -> (a, b) gives a > b (0 when either is null); name -> c gives c is null."""
    out = df
    for name, (a, b) in greater.items():
        out = out.withColumn(name, F.coalesce((F.col(a) > F.col(b)).cast("int"), F.lit(0)))
    for name, c in missing.items():
        out = out.withColumn(name, F.col(c).isNull().cast("int"))
    return out


def ratio_features(df: DataFrame, ratios: Mapping[str, tuple[str, str]] = {},
                   differences: Mapping[str, Sequence[str]] = {}) -> DataFrame:
    """name -> (a, b) gives a / b (null for a zero divisor); name -> [a, b, c...] gives a - b - c..."""
    out = df
    for name, (a, b) in ratios.items():
        out = out.withColumn(name, F.try_divide(F.col(a), F.col(b)))
    for name, cols in differences.items():
        expr = F.col(cols[0])
        for c in cols[1:]:
            expr = expr - F.col(c)
        out = out.withColumn(name, expr)
    return out


def cross_columns(df: DataFrame, crosses: Mapping[str, tuple[str, str]]) -> DataFrame:
    """name -> (a, b) gives a + '_' + b, null when either side is null."""
    out = df
    for name, (a, b) in crosses.items():
        out = out.withColumn(name, F.concat(F.col(a), F.lit("_"), F.col(b)))
    return out


def concat_text(df: DataFrame, cols: Sequence[str], name: str, sep: str = " ") -> DataFrame:
    """One text from several fields, nulls read as ''."""
    return df.withColumn(name, F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols]))


def extract_number(df: DataFrame, col: str, name: str, pattern: str = r"(-?[0-9]+)") -> DataFrame:
    """First regex group of ``pattern`` read as a whole number; null when absent."""
    return df.withColumn(name, F.nullif(F.regexp_extract(F.col(col), pattern, 1), F.lit("")).try_cast("bigint"))


def elapsed(df: DataFrame, start: str, end: str | None, name: str, unit: str = "day",
            as_of: str | None = None) -> DataFrame:
    """Days or seconds from ``start`` to ``end`` (or to a fixed as-of date)."""
    stop = F.col(end) if end is not None else F.to_timestamp(F.lit(as_of))
    if unit == "day":
        return df.withColumn(name, F.datediff(F.to_date(stop), F.to_date(F.col(start))))
    return df.withColumn(name, F.unix_timestamp(stop) - F.unix_timestamp(F.col(start)))


def incentive_curve(df: DataFrame, p: str) -> DataFrame:
    """Effort 5 ln(20p / (21p - 1)) and incentive 1000 * 400 ln(10 / (10 - effort)); null outside the domain."""
    prob = F.col(p)
    effort = F.when(prob > 1.0 / 21, 5 * F.ln(20 * prob / (21 * prob - 1)))
    incentive = F.when(effort < 10, 1000 * 400 * F.ln(10 / (10 - effort)))
    return df.withColumn("effort", effort).withColumn("incentive", incentive)


# ----------------------------------------------------------------- joins


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str]]], how: str = "inner") -> DataFrame:
    """Chain of equi-joins to attribute tables; Spark picks broadcast or sort-merge per join."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, how)
    return out


def left_enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """Left joins; duplicate dimension keys multiply rows, as in the source tables."""
    return enrich(fact, dims, "left")


def complete_keys(keys: DataFrame, df: DataFrame, key: str, defaults: Mapping[str, object]) -> DataFrame:
    """One row per required key, with a default where nothing was computed."""
    out = keys.select(key).distinct().join(df, key, "left")
    for c, v in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def semi_filter_any(df: DataFrame, key: str, key_tables: Sequence[DataFrame]) -> DataFrame:
    """Rows whose key appears in at least one of the key tables."""
    keys = None
    for t in key_tables:
        k = t.select(F.col(key)).distinct()
        keys = k if keys is None else keys.unionByName(k)
    return df.join(keys.distinct(), key, "left_semi")


def share_any_key(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that agree with some row of ``others`` in at least one of ``keys``, each as often as it is there.

    Every key is looked up among distinct values, so no row is multiplied. These
    are saved first; then Spark can split the rows of a very common value.
    """
    scratch_dir(df.sparkSession)
    out, found = df, F.lit(False)
    for i, key in enumerate(keys):
        out = out.join(others.select(key).distinct().withColumn(f"_shared_{i}", F.lit(True)).checkpoint(), key, "left")
        found = found | F.coalesce(f"_shared_{i}", F.lit(False))
    return out.where(found).select(df.columns)


def attach_pair_attributes(pairs: DataFrame, attrs: DataFrame, key: str, left: str, right: str) -> DataFrame:
    """Join one attribute table to both ends of a pair, suffixing columns _x and _y."""
    cols = [c for c in attrs.columns if c != key]
    x = attrs.select(F.col(key).alias(left), *[F.col(c).alias(f"{c}_x") for c in cols])
    y = attrs.select(F.col(key).alias(right), *[F.col(c).alias(f"{c}_y") for c in cols])
    return pairs.join(x, left, "left").join(y, right, "left")


def join_feature_blocks(blocks: Sequence[DataFrame], key: str) -> DataFrame:
    """Feature blocks side by side by key (left joins onto the first block), never by position."""
    out = blocks[0]
    for b in blocks[1:]:
        out = out.join(b, key, "left")
    return out


def lookup_replace(df: DataFrame, col: str, mapping: DataFrame, code: str, label: str,
                   default: str | None = None) -> DataFrame:
    """Codes to labels through a lookup table; unmapped codes pass through or take ``default``."""
    m = mapping.select(F.col(code).alias("_code"), F.col(label).alias("_label")).dropDuplicates(["_code"])
    out = df.join(m, F.col(col) == F.col("_code"), "left")
    fallback = F.lit(default) if default is not None else F.col(col)
    return out.withColumn(col, F.coalesce(F.col("_label"), fallback)).drop("_code", "_label")


# -------------------------------------------------------------- set ops


def stack_splits(frames: Mapping[str, DataFrame], split_col: str = "split") -> DataFrame:
    """Union by name with a split tag; columns absent from a frame are null there."""
    out = None
    for name, f in frames.items():
        tagged = f.withColumn(split_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def take_split(df: DataFrame, name: str, split_col: str = "split") -> DataFrame:
    return df.filter(F.col(split_col) == name).drop(split_col)


def dedupe_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def rows_occurring_once(a: DataFrame, b: DataFrame | None = None) -> DataFrame:
    """Rows appearing exactly once in a (plus b); unlike EXCEPT it drops rows repeated within a."""
    rows = a if b is None else a.unionByName(b)
    cols = rows.columns
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select(*cols)


def key_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Sizes of both key sets, their intersection, differences and union, in one aggregate."""
    ka = a.select(F.col(key)).distinct().withColumn("_a", F.lit(True))
    kb = b.select(F.col(key)).distinct().withColumn("_b", F.lit(True))
    j = ka.join(kb, key, "full")
    ina, inb = F.col("_a").isNotNull(), F.col("_b").isNotNull()
    return j.agg(
        F.count_if(ina).alias("n_a"), F.count_if(inb).alias("n_b"), F.count_if(ina & inb).alias("n_both"),
        F.count_if(ina & ~inb).alias("n_a_only"), F.count_if(~ina & inb).alias("n_b_only"),
        F.count(F.lit(1)).alias("n_union"),
    )


def compare_splits(df: DataFrame, cols: Sequence[str], split_col: str = "split",
                   a: str = "train", b: str = "test") -> DataFrame:
    """Level counts of each column side by side, marking levels seen on one side only."""
    long = df.select(split_col, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [split_col], list(cols), "column", "value")
    agg = long.groupBy("column", "value").agg(
        F.count_if(F.col(split_col) == a).alias(f"n_{a}"), F.count_if(F.col(split_col) == b).alias(f"n_{b}"))
    return agg.withColumn("only_in", F.when(F.col(f"n_{b}") == 0, a).when(F.col(f"n_{a}") == 0, b))


# ---------------------------------------------------------- summaries


def class_conditional_counts(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    long = df.select(label, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [label], list(cols), "column", "value")
    return long.groupBy(label, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and exact distinct non-null count per column, from one unpivot and two aggregates."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column").agg(F.sum("n").alias("n_rows"),
                                           F.count_if(F.col("value").isNotNull()).alias("n_distinct"))


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in cols])


def daily_series(df: DataFrame, ts: str, measures: Sequence[str]) -> DataFrame:
    return group_means(df.withColumn("day", F.to_date(F.col(ts))), ["day"], measures)


def group_log_sum(df: DataFrame, key: str, value: str, name: str = "log_sum") -> DataFrame:
    """Clip at 0, sum per key, then ln of the sum when positive, else 0 (not ln(1 + x))."""
    s = df.groupBy(key).agg(F.sum(F.greatest(F.coalesce(F.col(value), F.lit(0.0)), F.lit(0.0))).alias("_s"))
    return s.select(key, F.when(F.col("_s") > 0, F.ln("_s")).otherwise(F.lit(0.0)).alias(name))


def pivot_counts(df: DataFrame, row: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Two-way count table over fixed column levels, zero-filled."""
    return df.groupBy(row).agg(*[F.count_if(F.col(col) == lv).alias(str(lv)) for lv in levels])


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts over [min, max]; the last bin includes the maximum; empty bins kept."""
    v = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / w) + 1, F.lit(bins))).cast("int")
    counts = v.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("low"), (F.col("lo") + F.col("bin") * w).alias("high"),
        F.coalesce("n", F.lit(0)).alias("n"))


def list_length_stats(df: DataFrame, col: str) -> DataFrame:
    """Distribution of array lengths with the overall mean and maximum (null arrays count 0)."""
    lens = df.select(F.coalesce(F.size(F.col(col)), F.lit(0)).alias("_len")).select(
        F.when(F.col("_len") < 0, 0).otherwise(F.col("_len")).alias("length"))
    overall = lens.agg(F.avg("length").alias("mean_length"), F.max("length").alias("max_length"))
    return lens.groupBy("length").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(overall))


def distinct_tokens(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    items = df.select(F.explode(F.split(F.col(col), sep)).alias("t"))
    return items.select(F.trim("t").alias("token")).filter(F.col("token") != "").distinct()


# ----------------------------------------------------------------- order


def top_k(df: DataFrame, by: str, k: int, key: str, ascending: bool = False) -> DataFrame:
    """The k highest (or lowest) rows, ties by key: a distributed top-k, not a full sort."""
    o = F.col(by).asc() if ascending else F.col(by).desc()
    return df.orderBy(o, F.col(key)).limit(k)


def top_groups(df: DataFrame, key: str, measure: str, k: int, ascending: bool = False) -> DataFrame:
    means = df.groupBy(key).agg(F.avg(measure).alias(f"mean_{measure}")).filter(F.col(f"mean_{measure}").isNotNull())
    return top_k(means, f"mean_{measure}", k, key, ascending)


def above_group_quantile(df: DataFrame, group: str, score: str, q: float = 0.99) -> DataFrame:
    """Rows strictly above their group's linearly interpolated quantile."""
    w = Window.partitionBy(group)
    return df.withColumn("_q", F.percentile(score, q).over(w)).filter(F.col(score) > F.col("_q")).drop("_q")


def rows_at_group_max(df: DataFrame, group: str, score: str, key: str, ties: bool = True) -> DataFrame:
    """Rows at their group's maximum: all ties, or only the first by key; null scores never count.

    All ties come from a partial aggregate joined back on (group, score), so
    a hot group is spread by score; the single-row form is a group-limited rank.
    """
    if ties:
        best = df.groupBy(group).agg(F.max(score).alias(score))
        return df.join(best, [group, score], "left_semi")
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(key))
    scored = df.filter(F.col(score).isNotNull())
    return scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def collect_ranked(df: DataFrame, group: str, item: str, score: str, groups: DataFrame | None = None) -> DataFrame:
    """Items per group in ascending score order (item breaks ties); groups without items keep an empty list."""
    lists = df.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(score, item))), lambda s: s[item]).alias("items"))
    if groups is None:
        return lists
    return groups.select(group).distinct().join(lists, group, "left").withColumn(
        "items", F.coalesce("items", F.array().cast(lists.schema["items"].dataType)))


# ------------------------------------------------------ predictions


def apply_threshold(df: DataFrame, score: str, t: float, name: str = "label", inclusive: bool = True) -> DataFrame:
    cond = F.col(score) >= t if inclusive else F.col(score) > t
    return df.withColumn(name, cond.cast("int"))


def confusion_matrix(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def error_report(df: DataFrame, label: str, pred: str, only_wrong: bool = True) -> DataFrame:
    return df.filter(~F.col(label).eqNullSafe(F.col(pred))) if only_wrong else df


def average_predictions(frames: Sequence[DataFrame], key: str, pred: str = "prediction") -> DataFrame:
    """Unweighted mean of several models' predictions per key."""
    out = None
    for i, f in enumerate(frames):
        part = f.select(key, F.col(pred).alias("_p"), F.lit(i).alias("_m"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy(key).agg(F.avg("_p").alias(pred), F.count_distinct("_m").alias("n_models"))


def majority_vote(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Most frequent label per key; the smallest label wins ties."""
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(label))
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*keys, label)
