"""Predictions for rows whose labels were taken away, against those labels."""

import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import text_models


@pytest.fixture
def tables_with(spark, sf_dir, tmp_path):
    """A folder of the same tables, one of them replaced."""

    def build(name, df):
        for file in os.listdir(sf_dir):
            if file != f"{name}.parquet":
                os.symlink(os.path.join(sf_dir, file), tmp_path / file)
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return build


def test_labels_of_unseen_documents(spark, sf_dir, tables_with):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    hidden = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    folder = tables_with("labels", labels.where(~hidden))
    got = text_models.quality_toxic_multilabel(spark, folder).join(labels.where(hidden), "doc_id").cache()
    for name in ("quality", "toxic"):
        share = labels.where(~hidden).agg(F.avg(name)).first()[0]
        right = F.when(F.col(name) == 1, F.col(f"p_{name}")).otherwise(1 - F.col(f"p_{name}"))
        guess = F.when(F.col(name) == 1, share).otherwise(1 - share)
        row = got.where(F.col(name).isNotNull()).agg(F.avg(-F.ln(right)).alias("model"), F.avg(-F.ln(guess)).alias("share"), F.count("*").alias("n")).first()
        assert row.n > 0 and row.model < row.share, (name, row)
