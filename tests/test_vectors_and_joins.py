"""Distributed decomposition, repeatable noise and joins that never multiply rows, against plain versions."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.noise import hashed_normals
from tessera.models.decomposition import truncated_svd
from tessera.operators.frames import share_any_key
from tessera.plans import authorship, text_models


def oriented(vectors):
    return vectors * np.sign(vectors[np.argmax(np.abs(vectors).round(12), axis=0), range(vectors.shape[1])])


@pytest.mark.parametrize("block", [3, 40])
def test_decomposition_equals_numpy(spark, block):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(60, 25)) * (rng.random((60, 25)) < 0.3) * np.linspace(3, 0.5, 25)
    entries = [(int(i), f"{j:02}", float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))]
    found = truncated_svd(spark.createDataFrame(entries, "r int, c string, v double"), "r", "c", "v", 4, block=block)
    _, values, right = np.linalg.svd(matrix)
    right = oriented(right[:4].T)
    assert found.values == pytest.approx(values[:4], abs=1e-9)
    loadings = {x.c: x.vector for x in found.loadings.collect()}
    coordinates = {x.r: x.vector for x in found.coordinates.collect()}
    assert np.abs(np.array([loadings[f"{j:02}"] for j in range(25)]) - right).max() < 1e-6
    expected = matrix @ right
    assert all(np.abs(np.array(v) - expected[i]).max() < 1e-6 for i, v in coordinates.items())


def test_decomposition_of_few_and_no_entries(spark):
    entries = spark.createDataFrame([(1, "a", 3.0), (2, "a", 4.0), (2, "b", 0.0)], "r int, c string, v double")
    found = truncated_svd(entries, "r", "c", "v", 5)
    assert found.values == pytest.approx([5.0])
    assert {x.r: x.vector for x in found.coordinates.collect()} == {1: pytest.approx([3.0]), 2: pytest.approx([4.0])}
    none = truncated_svd(entries.limit(0), "r", "c", "v", 5)
    assert none.values == [] and none.coordinates.count() == none.loadings.count() == 0


def test_every_text_has_all_components(spark, sf_dir):
    rows = text_models.latent_semantic_components(spark, sf_dir).collect()
    assert len(rows) == 20 * authorship.texts(spark, sf_dir).count()
    square = Counter()
    for r in rows:
        square[r.component, r.singular_value] += r.coordinate**2
    # The coordinates on a component are as long as its singular value.
    assert all(math.sqrt(s) == pytest.approx(value, rel=1e-9) for (_, value), s in square.items()) and len(square) == 20


def test_noise_depends_on_the_word_alone(spark):
    words = spark.range(2000).select(F.col("id").cast("string").alias("word"))
    draw = lambda df: {r[0]: r[1] for r in df.select("word", hashed_normals(F.col("word"), F.lit(10), 0.6)).collect()}
    got = draw(words)
    assert draw(words.where("word < '3'").repartition(3)) == {k: v for k, v in got.items() if k < "3"}
    flat = np.array(list(got.values())).ravel()
    assert abs(flat.mean()) < 0.02 and abs(flat.std() - 0.6) < 0.02 and 0.66 < (np.abs(flat) < 0.6).mean() < 0.70
    assert len(set(flat)) == len(flat)


def test_starting_weights_of_words(spark, sf_dir):
    lookup = {r.term_id: r for r in authorship.embedding_lookup(spark, sf_dir).collect()}
    got = {r.term_id: r for r in authorship.sequence_embedding_matrix(spark, sf_dir).collect()}
    assert set(got) == {0, *lookup}
    assert (got[0].term, got[0].known, set(got[0].vector)) == (None, False, {0.0})
    for k, r in lookup.items():
        assert (got[k].term, got[k].known, len(got[k].vector)) == (r.term, r.known, len(r.vector))
        assert (got[k].vector == r.vector) == r.known


def test_rows_that_share_either_key_keep_their_number(spark):
    rows = [(1, 1), (1, 1), (1, 9), (5, 2), (5, 5), (None, 2), (None, None), (7, 7)]
    df = spark.createDataFrame(rows, "a int, b int").withColumn("c", F.lit(0))
    others = spark.createDataFrame([(1, 2), (1, 2), (None, None), (1, 1)], "a int, b int")
    got = Counter(tuple(r)[:2] for r in share_any_key(df, others, ["a", "b"]).collect())
    assert got == Counter([(1, 1), (1, 1), (1, 9), (5, 2), (None, 2)])
    assert share_any_key(df, others.limit(0), ["a", "b"]).count() == 0
