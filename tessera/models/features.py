"""Model matrices: mean imputation with missing flags, then one assembled vector.

Means come from the training rows only, in one aggregate; the transform is a
column expression, so scoring never needs the training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def impute_and_assemble(
    df: DataFrame, fit_on: DataFrame, numeric: Sequence[str], plain: Sequence[str] = (), out: str = "features"
) -> tuple[DataFrame, list[str]]:
    """Fill nulls of ``numeric`` with training means, add ``<c>_missing`` flags, assemble.

    Returns the frame with the vector column and the slot names in order.
    """
    means = fit_on.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first()
    cols, names = [], []
    for c in numeric:
        m = means[c] if means[c] is not None else 0.0
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(float(m))).alias(f"_f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"_f_{c}_missing"))
        names += [c, f"{c}_missing"]
    for c in plain:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}"))
        names.append(c)
    wide = df.select("*", *cols)
    inputs = [f"_f_{n}" for n in names]
    assembled = VectorAssembler(inputCols=inputs, outputCol=out).transform(wide).drop(*inputs)
    return assembled, names


def level_code(col: str) -> Column:
    """A number for each text value that keeps the order of the values, from their first six bytes.

    Trees need no more than that order to part the levels, so no list of levels
    is made. Values that begin alike share a number; ``level_hash`` tells them
    apart. Null is -1.
    """
    first = F.rpad(F.hex(F.encode(F.col(col), "UTF-8")), 12, "0")
    return F.when(F.col(col).isNull(), -1.0).otherwise(F.conv(first, 16, 10).cast("double"))


def level_hash(col: str) -> Column:
    """A number for each text value from all of it, in no order. Null is -1."""
    # A double holds whole numbers of 53 bits exactly.
    return F.when(F.col(col).isNull(), -1.0).otherwise(F.pmod(F.xxhash64(col), F.lit(2**53)).cast("double"))
