"""From raw documents to packed training sequences.

Each stage reads the documents that the stage before has written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import fingerprint_copies, line_templates, preference_quality, sequence_packing, source_mixture
from tessera.llm.common import saved
from tessera.sources.tables import read_table

#: Name and function of (spark, documents, folder of the tables). All but the last return documents.
STAGES = [
    ("quality classifier", preference_quality.keep_good),
    ("line dedup", line_templates.drop_recurring),
    ("near-duplicate documents", fingerprint_copies.keep_one_of_each),
    ("source mixture", source_mixture.repeat_by_epochs),
    ("sequence packing", sequence_packing.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
