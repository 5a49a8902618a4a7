"""Readers and writers for the raw formats the jobs receive.

Text formats are read by Spark's own scanners with declared schemas; whole
lines are parsed with ``from_csv`` or ``split`` when a record may be
malformed, so bad rows can be counted and dropped rather than silently kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType


def read_delimited(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
                   names: Sequence[str] | None = None, header: bool = True) -> DataFrame:
    """CSV or TSV with a header (multi-line quoted fields allowed); optional positional rename."""
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", True).option("escape", '"')
    df = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", False).csv(path)
    return df.toDF(*names) if names else df


def read_csv_tolerant(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """CSV with a header whose malformed lines are dropped.

    Lines are read as text and parsed whole, so which columns are used later
    never changes which lines count as well-formed. Blank lines are dropped too.
    """
    parsed = F.from_csv("value", schema + ", _corrupt string", {"sep": sep, "columnNameOfCorruptRecord": "_corrupt"})
    names = StructType.fromDDL(schema).fieldNames()
    lines = spark.read.text(path).filter((F.trim("value") != "") & (F.col("value") != sep.join(names)))
    rows = lines.select(parsed.alias("row"), F.size(F.split("value", f"\\Q{sep}\\E", -1)).alias("fields"))
    return rows.filter(F.col("row._corrupt").isNull() & (F.col("fields") >= len(names))).select(*[F.col("row")[n].alias(n) for n in names])


def load_plain_lines(spark: SparkSession, path: str, schema: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Typed rows of the well-formed lines of text with a header, and the other lines as ``value``.

    Quotes and backslashes are ordinary characters.  A line is well-formed when it has one field for each column and
    every field of an integer column is empty or a whole number that fits it.  Empty fields are null.
    """
    columns = StructType.fromDDL(schema).fields
    lines = spark.read.text(path).filter(F.col("value") != sep.join(c.name for c in columns))
    lines = lines.withColumn("_f", F.split("value", f"\\Q{sep}\\E", -1))
    good, values = F.size("_f") == len(columns), []
    for i, c in enumerate(columns):
        field = F.get("_f", F.lit(i))
        typed = F.nullif(field, F.lit("")).try_cast(c.dataType)
        if isinstance(c.dataType, IntegralType):
            good = good & ((field == "") | (field.rlike(r"^-?[0-9]+\z") & typed.isNotNull()))
        values.append(typed.alias(c.name))
    return lines.filter(good).select(*values), lines.filter(~F.coalesce(good, F.lit(False))).select("value")


def read_shards(spark: SparkSession, pattern: str, schema: str, sep: str = ",") -> DataFrame:
    """Numbered files, also in nested folders, as one table with each row's source file."""
    df = (spark.read.option("header", True).option("sep", sep).option("recursiveFileLookup", True)
          .schema(schema).csv(pattern))
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def jsonl_to_table(spark: SparkSession, path: str, schema: str, strip: Sequence[str] = ()) -> DataFrame:
    """Chosen fields of JSON lines, with commas and line feeds removed from ``strip`` text fields."""
    df = spark.read.schema(schema).json(path)
    for c in strip:
        df = df.withColumn(c, F.translate(F.col(c), ",\n", ""))
    return df


def repair_delimited(lines: DataFrame, n_head: int, n_tail: int, sep: str = ",",
                     keep: str = r"[^\p{L}\p{N}\s,.:/_-]", id_col: str = "id") -> DataFrame:
    """Strip characters outside a whitelist, rejoin surplus middle fields, keep integer ids.

    A line with more fields than ``n_head + 1 + n_tail`` gets its middle
    fields joined with spaces into one text field; one with fewer is dropped.
    """
    clean = F.split(F.regexp_replace(F.col("value"), keep, ""), f"\\Q{sep}\\E", -1)
    n = F.size(clean)
    head = F.slice(clean, 1, n_head)
    mid = F.array_join(F.slice(clean, n_head + 1, F.greatest(n - n_head - n_tail, F.lit(1))), " ")
    tail = F.slice(clean, F.greatest(n - n_tail + 1, F.lit(1)), n_tail)
    rows = lines.filter(n > n_head + n_tail).select(F.concat(head, F.array(mid), tail).alias("f"))
    key = F.trim(F.col("f")[0])
    rows = rows.filter(key.rlike(r"^[+-]?[0-9]+$")).select(key.try_cast("bigint").alias(id_col), F.col("f").alias("fields"))
    return rows.filter(F.col(id_col).isNotNull())


def read_code_lookup(spark: SparkSession, path: str, sep: str = ":") -> DataFrame:
    """Lines like 'code: label' to a lookup table."""
    lines = spark.read.text(path).filter(F.col("value").contains(sep))
    return lines.select(F.trim(F.split_part("value", F.lit(sep), F.lit(1))).alias("code"),
                        F.trim(F.expr(f"substring(value, instr(value, '{sep}') + 1)")).alias("label"))


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Lines like 'word v1 v2 ...' to (word, vector array<double>)."""
    parts = spark.read.text(path).select(F.split(F.trim("value"), r"\s+").alias("p")).filter(F.size("p") > 1)
    return parts.select(F.col("p")[0].alias("word"),
                        F.transform(F.slice("p", 2, F.size("p") - 1), lambda x: x.try_cast("double")).alias("vector"))


def write_csv(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Chosen columns in order, with a header."""
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Register the result as a catalog table (external when a path is given) and return it."""
    w = df.write.mode("overwrite")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def checkpoint_features(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate table as Parquet and read it back, which keeps types and cuts lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
