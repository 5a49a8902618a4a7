"""Rare input that once gave wrong results or stopped a job."""

from pyspark.sql import functions as F

from tessera.functions.timeparse import epoch_day, parse_wallclock
from tessera.plans import sessions


def test_times_out_of_range_are_null(spark):
    df = spark.createDataFrame([("2017-01-01 10:00:60", -(2**63)), ("2017-01-01 10:00:59", 86400)], "t string, e long")
    rows = df.select(parse_wallclock(F.col("t")).isNull().alias("bad"), epoch_day("e").alias("day")).collect()
    assert [tuple(r) for r in rows] == [(True, None), (False, 1)]


def test_json_columns_are_parsed_once_and_whole(spark):
    row = {c: "{}" for c in sessions.JSON_COLUMNS} | {"device": '{"browser": "b"}', "totals": '{"hits": "1"} more', "session_id": "s"}
    df = sessions.flatten_sessions(spark.createDataFrame([row]), ["session_id"])
    got = df.first()
    assert (got.device_browser, got.totals_hits) == ("b", None)
    # Rows given by the test are folded into the plan, so the parsed plan is the one to count in.
    assert df._jdf.queryExecution().analyzed().toString().count("from_json") == 4


def test_crosses_join_both_values(spark, sf_dir):
    got = sessions.session_cross_grid(spark, sf_dir)
    flat = sessions.session_flatten(spark, sf_dir)
    assert len(got.columns) == 29
    name = "geoNetwork_city_device_browser"
    expected = flat.select("session_id", F.concat_ws("_", "geoNetwork_city", "device_browser").alias(name)).where("geoNetwork_city is not null and device_browser is not null")
    assert got.select("session_id", name).where(f"{name} is not null").exceptAll(expected).count() == 0
    assert got.where(f"{name} is not null").count() == expected.count()
