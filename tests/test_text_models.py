"""Held-out quality of the authorship models, and word vectors on small made-up lists."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.models.features import level_code, level_hash
from tessera.operators.stats import exact_quantiles
from tessera.plans import revenue_models, sessions, text_models


@pytest.fixture(scope="module")
def masked(spark, sf_dir, tmp_path_factory):
    """The tables with the author of a fifth of the labelled texts taken away, and those authors."""
    folder = tmp_path_factory.mktemp("masked")
    for name in ("embeddings", "dictionary_words", "word_tags"):
        os.symlink(os.path.join(sf_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    texts = spark.read.parquet(f"{sf_dir}/authorship.parquet")
    hidden = F.crc32("id") % 5 == 0
    texts.withColumn("author", F.when(~hidden, F.col("author"))).write.parquet(str(folder / "authorship.parquet"))
    return str(folder), texts.where(hidden & F.col("author").isNotNull()).select("id", "author")


@pytest.mark.parametrize("model", [
    text_models.authorship_probabilities, text_models.authorship_boosted_probabilities, text_models.authorship_mlp,
])
def test_authors_of_unseen_texts(spark, masked, model):
    folder, truth = masked
    rows = model(spark, folder).join(truth, "id").select("*", F.coalesce(
        *[F.when(F.col("author") == c, F.col(f"p_{c}")) for c in text_models.CLASSES]).alias("p")).collect()
    assert len(rows) == truth.count()
    assert all(abs(r.p_ava + r.p_bex + r.p_cor - 1) < 1e-6 for r in rows)
    # Guessing evenly among three authors is right a third of the time.
    assert sum(r.p == max(r.p_ava, r.p_bex, r.p_cor) for r in rows) > 0.5 * len(rows)


def test_quantiles_with_one_dominant_value(spark):
    rows = [("a", 0.0)] * 97 + [("a", 5.0), ("a", 6.0), ("a", None), ("b", 1.0), ("b", 2.0)]
    got = {r.g: tuple(r)[1:] for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", [0.0, 0.25, 0.995, 1.0]).collect()}
    assert got["a"] == (99, 0.0, 0.0, pytest.approx(5.51), 6.0)
    assert got["b"] == (2, 1.0, 1.25, pytest.approx(1.995), 2.0)


def test_level_codes_keep_the_order(spark):
    values = ["", "Chrome", "Edge", "a", "b", "été", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", level_code("v").alias("code")).orderBy("code").collect()
    assert [r.v for r in rows] == [None, *values[:-1]]


def test_session_features_tell_whole_crosses_apart(spark, sf_dir):
    matrix, names = revenue_models.session_matrix(spark, sf_dir)
    crosses = sessions.with_crosses(sessions.flatten_sessions(sessions.sessions(spark, sf_dir), ["channel_grouping"]))
    slots = [i for i, n in enumerate(names) if n.removesuffix("_hash").removesuffix("_idx") == "source_country"]
    codes = matrix.select(vector_to_array("features").alias("f")).select(*[F.col("f")[i] for i in slots]).distinct().count()
    assert codes == crosses.select("source_country").distinct().count()


def test_level_hashes_use_the_whole_value(spark):
    rows = spark.createDataFrame([("organic-a",), ("organic-b",), ("organic-b",), (None,)], "v string").select(level_hash("v").alias("code")).collect()
    codes = [r.code for r in rows]
    assert codes[1] == codes[2] and len(set(codes)) == 3 and codes[3] == -1
