"""Truncated singular value decomposition of a sparse matrix that is stored as a table of entries.

A block of random vectors, one number of each for every column, is multiplied by
the matrix and its transpose again and again. All blocks together span a space
that soon holds the leading singular vectors. Vectors live in tables; only sums of
their products, a small square matrix, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.noise import hashed_normals
from tessera.session import scratch_dir


@dataclass
class Decomposition:
    """Singular ``values`` in descending order; ``loadings`` and ``coordinates`` have a ``vector`` with a number for each."""

    values: list[float]
    loadings: DataFrame
    coordinates: DataFrame


def _product(entries: DataFrame, value: str, vectors: DataFrame, by: str, to: str) -> DataFrame:
    """The matrix, or its transpose, times ``vectors``: (``to``, ``vector``)."""
    scaled = entries.join(vectors, by).select(to, array_to_vector(F.transform("vector", lambda x: x * F.col(value))).alias("v"))
    return scaled.groupBy(to).agg(vector_to_array(Summarizer.sum(F.col("v"))).alias("vector"))


def _products_of(rows: DataFrame, *columns: str) -> np.ndarray:
    """Sums over all rows of the products of every two numbers in the arrays ``columns``."""

    def partial(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                block = np.hstack([_matrix(batch.column(i)) for i in range(batch.num_columns)])
                total = total + block.T @ block
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": list(range(len(total))), "sums": total.tolist()})

    sums = rows.select(*columns).mapInArrow(partial, "i bigint, sums array<double>")
    found = sums.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("i").collect()
    return np.array([r.sums for r in found])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _times(vector: Column, matrix: np.ndarray) -> Column:
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def times(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.vstack(rows.to_numpy()) @ matrix)) if len(rows) else rows

    return times(vector)


def truncated_svd(
    entries: DataFrame, row: str, column: str, value: str, k: int, block: int | None = None, tolerance: float = 1e-9, rounds: int = 60
) -> Decomposition:
    """The ``k`` largest singular values with the column loadings and row coordinates that belong to them.

    ``entries`` has one row for each nonzero entry, without nulls. A matrix of
    lower rank has fewer values, and an empty one has none. ``loadings`` are the
    right singular vectors, each with its entry of largest size positive, the
    smaller column on ties; ``coordinates`` are the matrix times these. Stops
    when every vector is exact up to ``tolerance`` times the largest squared
    value, or after ``rounds`` blocks.
    """
    scratch_dir(entries.sparkSession)
    entries = entries.select(row, column, F.col(value).cast("double").alias(value)).checkpoint()
    block = block or 5 * k
    names = entries.select(column).distinct()
    width = names.count()
    start = names.withColumn("new", hashed_normals(F.col(column), F.lit(min(block, max(width, 1)))))
    # ``q`` are all vectors so far and ``w`` is their product with the matrix and its transpose.
    basis = start.withColumns({"q": F.array().cast("array<double>"), "w": F.array().cast("array<double>")}).checkpoint()
    size, scores, values = 0, np.zeros((0, 0)), np.zeros(0)
    for _ in range(rounds if width else 0):
        added = _orthogonal(_products_of(basis, "q", "new"), size)
        first = basis.withColumn("new", _times(F.concat("q", "new"), added))
        # The second pass removes what rounding has left in the directions of ``q``.
        added = _orthogonal(_products_of(first, "q", "new"), size)[:, : width - size]
        fresh = first.select(column, "q", "w", _times(F.concat("q", "new"), added).alias("vector")).checkpoint()
        onward = _product(entries, value, _product(entries, value, fresh.select(column, "vector"), column, row), row, column)
        basis = fresh.join(onward.withColumnRenamed("vector", "new"), column).select(
            column, F.concat("q", "vector").alias("q"), F.concat("w", "new").alias("w"), "new"
        ).checkpoint()
        size += added.shape[1]
        sums = _products_of(basis, "q", "w")
        values, scores, error = _leading(sums, size, k)
        if size >= width or error <= tolerance * values[0]:
            break
    if not len(values):
        none = entries.select(F.array().cast("array<double>").alias("vector"), row, column).limit(0)
        return Decomposition([], none.select(column, "vector"), none.select(row, "vector"))
    loadings = basis.select(column, _times(F.col("q"), scores).alias("vector")).checkpoint()
    largest = loadings.select(column, F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.min(F.struct(-F.round(F.abs("x"), 12), column, F.signum("x").alias("sign"))).alias("top")
    )
    signs = [r.sign or 1.0 for r in largest.orderBy("i").select("top.sign").collect()]  # one for each value
    loadings = loadings.select(column, _times(F.col("vector"), np.diag(signs)).alias("vector"))
    return Decomposition(np.sqrt(values).tolist(), loadings, _product(entries, value, loadings, column, row))


def _orthogonal(sums: np.ndarray, size: int) -> np.ndarray:
    """What turns the first ``size`` vectors and the new ones into new ones of length 1 that are orthogonal to all.

    Directions in which the new vectors hardly reach are left out.
    """
    old, cross, new = sums[:size, :size], sums[:size, size:], sums[size:, size:]
    share = np.linalg.solve(old, cross) if size else cross
    scale = 1 / np.sqrt(np.maximum(np.diag(new), 1e-300))
    rest = (new - cross.T @ share) * np.outer(scale, scale)
    strength, directions = np.linalg.eigh((rest + rest.T) / 2)
    kept = np.flatnonzero(strength > 1e-13)[::-1]
    mixed = scale[:, None] * directions[:, kept] / np.sqrt(strength[kept])
    return np.vstack([-share @ mixed, mixed])


def _leading(sums: np.ndarray, size: int, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``k`` largest squared singular values within the vectors so far, their coefficients and the largest error."""
    own, cross, moved = sums[:size, :size], sums[:size, size:], sums[size:, size:]
    # Whitening by the vectors' own products makes up for any small angle between them.
    length, turn = np.linalg.eigh(own)
    white = turn / np.sqrt(length)
    squares, vectors = np.linalg.eigh(white.T @ ((cross + cross.T) / 2) @ white)
    order = np.argsort(-squares)[:k]
    order = order[squares[order] > 1e-14 * max(squares.max(), 1e-300)]
    squares, scores = squares[order], white @ vectors[:, order]
    errors = np.einsum("ij,ik,kj->j", scores, moved, scores) - squares**2
    return squares, scores, float(np.sqrt(np.maximum(errors, 0)).max(initial=0.0))
