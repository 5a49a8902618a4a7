"""General operators on small hand-built frames, including nulls and repeats."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators import frames as T
from tessera.sources import io


def test_filters_flags_and_ratios(spark):
    df = spark.createDataFrame([(1, "Red", 5.0, 2.0), (2, "blue", None, 1.0), (3, "GREEN", 0.0, 0.0)],
                               "id int, c string, a double, b double")
    assert [r.id for r in T.filter_rows(df, one_of={"c": ["red", "green"]}, between={"a": (0, None)}).collect()] == [1, 3]
    f = T.indicator_flags(df, greater={"a_gt_b": ("a", "b")}, missing={"a_missing": "a"})
    f = T.ratio_features(f, ratios={"r": ("a", "b")}, differences={"d": ["a", "b"]})
    rows = {r.id: r for r in f.collect()}
    assert (rows[1].a_gt_b, rows[2].a_gt_b, rows[2].a_missing) == (1, 0, 1)
    assert rows[1].r == 2.5 and rows[3].r is None and rows[1].d == 3.0


def test_coerce_numeric_nulls_bad_text(spark):
    df = spark.createDataFrame([("1.5",), ("abc",), ("NaN",), (None,), (" 7 ",)], "v string")
    assert [r.v for r in T.coerce_numeric(df, ["v"]).collect()] == [1.5, None, None, None, 7.0]


def test_joins_complete_semi_and_lookup(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    vals = spark.createDataFrame([("a", 3.0)], "k string, v double")
    out = {r.k: r.v for r in T.complete_keys(keys, vals, "k", {"v": 0.0}).collect()}
    assert out == {"a": 3.0, "b": 0.0, "c": 0.0}
    one = spark.createDataFrame([("a",)], "k string")
    two = spark.createDataFrame([("c",), ("c",)], "k string")
    assert sorted(r.k for r in T.semi_filter_any(keys, "k", [one, two]).collect()) == ["a", "c"]
    codes = spark.createDataFrame([("a", "Apple")], "code string, label string")
    got = sorted(r.k for r in T.lookup_replace(keys, "k", codes, "code", "label", default="other").collect())
    assert got == ["Apple", "other", "other"]


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "x int")
    b = spark.createDataFrame([(3,), (4,)], "x int")
    assert sorted(r.x for r in T.rows_occurring_once(a, b).collect()) == [2, 4]
    o = T.key_overlap(a, b, "x").first()
    assert (o.n_a, o.n_b, o.n_both, o.n_a_only, o.n_b_only, o.n_union) == (3, 2, 1, 2, 1, 4)
    st = T.stack_splits({"train": a.withColumn("y", F.lit(1)), "test": b})
    assert st.filter("split = 'test'").filter(F.col("y").isNull()).count() == 2
    assert T.take_split(st, "train").count() == 4


def test_log_sum_histogram_and_ranking(spark):
    df = spark.createDataFrame([("u", 10.0), ("u", -5.0), ("v", None), ("w", 0.0)], "k string, v double")
    got = {r.k: r.log_sum for r in T.group_log_sum(df, "k", "v").collect()}
    assert got == {"u": math.log(10.0), "v": 0.0, "w": 0.0}
    h = T.histogram(spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double"), "x", 2).collect()
    assert [(r.bin, r.n) for r in sorted(h)] == [(1, 1), (2, 2)]
    s = spark.createDataFrame([("g", 1, 5), ("g", 2, 5), ("g", 3, 1), ("h", 4, None)], "g string, id int, s int")
    assert sorted(r.id for r in T.rows_at_group_max(s, "g", "s", "id").collect()) == [1, 2]
    assert [r.id for r in T.rows_at_group_max(s, "g", "s", "id", ties=False).collect()] == [1]
    lists = {r.g: r["items"] for r in T.collect_ranked(s.filter("s is not null"), "g", "id", "s", s).collect()}
    assert lists == {"g": [3, 1, 2], "h": []}
    assert [r.g for r in T.top_groups(s, "g", "s", 1).collect()] == ["g"]


def test_votes_averages_and_incentive(spark):
    v = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 2)], "k string, y int")
    assert {r.k: r.y for r in T.majority_vote(v, ["k"], "y").collect()} == {"a": 2, "b": 1}
    p1 = spark.createDataFrame([("a", 1.0)], "k string, prediction double")
    p2 = spark.createDataFrame([("a", 3.0)], "k string, prediction double")
    assert T.average_predictions([p1, p2], "k").first().prediction == 2.0
    inc = T.incentive_curve(spark.createDataFrame([(0.02,), (0.9,)], "p double"), "p").collect()
    assert inc[0].effort is None and inc[1].incentive > 0


def test_readers_drop_bad_rows_and_parse_lines(spark):
    folder = tempfile.mkdtemp(prefix="tessera-io-")
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write("id,amount\n1,2.5\n2,not-a-number\n3,4.0\n")
    good = io.read_csv_tolerant(spark, os.path.join(folder, "t.csv"), "id int, amount double")
    assert sorted(r.id for r in good.collect()) == [1, 3]
    assert [r.id for r in good.select("id").orderBy("id").collect()] == [1, 3] and good.count() == 2
    with open(os.path.join(folder, "v.txt"), "w") as f:
        f.write("cat 0.1 0.2\ndog 0.3 0.4\n")
    vecs = {r.word: r.vector for r in io.read_word_vectors(spark, os.path.join(folder, "v.txt")).collect()}
    assert vecs == {"cat": [0.1, 0.2], "dog": [0.3, 0.4]}
    with open(os.path.join(folder, "c.txt"), "w") as f:
        f.write("1: Graduate\n2: High school: some\nno separator\n")
    codes = {r.code: r.label for r in io.read_code_lookup(spark, os.path.join(folder, "c.txt")).collect()}
    assert codes == {"1": "Graduate", "2": "High school: some"}
    with open(os.path.join(folder, "j.json"), "w") as f:
        f.write('{"author": "a,b", "body": "x,\\ny", "score": 3}\n')
    j = io.jsonl_to_table(spark, os.path.join(folder, "j.json"), "author string, body string, score int",
                          ["author", "body"]).first()
    assert (j.author, j.body, j.score) == ("ab", "xy", 3)
    lines = spark.createDataFrame([("7,a,b,c,z",), ("x,a,z",), ("8,z",)], "value string")
    fixed = io.repair_delimited(lines, 1, 1).collect()
    assert [(r.id, r.fields) for r in fixed] == [(7, ["7", "a b c", "z"])]
