"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: A run of ASCII white space. A word is a run of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a batch function gets at once.
_ROWS = 500


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it from there.

    What follows then starts from files that outlive any executor, and a
    table that several later steps need is computed only once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, build: Callable[[], Callable[[pa.RecordBatch], Iterator[dict]]], schema: str) -> DataFrame:
    """Run a batch function over ``df``, its state made anew in every task.

    ``build`` returns a function that turns one Arrow batch into any number of
    dictionaries of column lists. It gets few rows at a time, so the Python
    values it makes of them stay small whatever the batch size of the session.
    """
    target = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = build()
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS):
                for columns in step(batch.slice(i, _ROWS)):
                    yield pa.RecordBatch.from_pydict(columns, schema=target)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
