"""Removal of recurring lines by a tree of log templates.

Lines such as notices and log entries recur across documents with a few fields
changed. A line's path in the tree is its number of words and its leading words,
words with digits counting as one wildcard. The rest of the line is cut into a
fixed number of segments. A template leaves a few of the segments open, and all
lines of the leaf that agree in the others belong to it, however often the values
of the open segments recur. Lines whose template recurs in many documents are
removed wherever they appear again. A long line hardly recurs by chance, so two
documents are enough for it. Very short lines are only compared as a whole, and so
are rows of a table: what differs between them are the values, not the fields of a notice.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import map_batches, saved
from tessera.sources.tables import read_table

_LINES = "doc bigint, id bigint, line int, needed int, leaf bigint, exact bigint, segments array<int>"
_VARIANTS = "leaf bigint, exact bigint, segments array<int>, needed int, n bigint"
_VARIABLE = re.compile(rb"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*")


def _hash(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data), "big", signed=True)


def line_paths(
    text: str | None, leading: int, segments: int, least: int, long: int, min_documents: int, min_documents_long: int
) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """Line number, documents needed, leaf, digest of the masked line and its segments, for every line with a word.

    Lines keep their digits and have no segments if under ``least`` of their
    words, or under half of them, are free of digits.
    """
    for number, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")):
        words = line.split()
        if not words:
            continue
        needed = min_documents_long if len(words) >= long else min_documents
        masked = _VARIABLE.sub(b"<*>", line).split()
        constant = len(masked) - masked.count(b"<*>")
        if constant < max(least, len(masked) / 2):
            whole = _hash(b" ".join(words))
            yield number, needed, whole, whole, []
            continue
        words = masked
        rest, n = words[leading:], min(segments, max(len(words) - leading, 0))
        cuts = [len(rest) * i // n for i in range(n + 1)] if n else []
        yield (
            number, needed, _hash(b"%d %s" % (len(words), b" ".join(words[:leading]))), _hash(b" ".join(words)),
            # Only segments of one leaf are compared, so 32 bits tell them apart.
            [_hash(b" ".join(rest[a:b])) >> 32 for a, b in zip(cuts, cuts[1:])],
        )


def _most_open(n: int, similar: float) -> int:
    return int(n * (1 - similar) + 1e-9)


def open_templates(leaf: int, segments: list[int], similar: float) -> Iterator[int]:
    """Digests of a line's templates: one for each choice of open segments that leaves the share ``similar`` fixed."""
    n = len(segments)
    for k in range(1, _most_open(n, similar) + 1):
        for places in combinations(range(n), k):
            fixed = [s for i, s in enumerate(segments) if i not in places]
            yield _hash(struct.pack(f"<q{k}b{n - k}i", leaf, *places, *fixed))


def fixed_blocks(leaf: int, segments: list[int], similar: float) -> Iterator[int]:
    """Digests of neighbouring segments, one block more than segments can be open.

    Two lines of one template therefore have at least one block in common.
    """
    n, most = len(segments), _most_open(len(segments), similar)
    for i in range(most + 1 if most else 0):
        block = segments[n * i // (most + 1) : n * (i + 1) // (most + 1)]
        yield _hash(struct.pack(f"<qb{len(block)}i", leaf, i, *block))


def template_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10,
    leading: int = 2, segments: int = 8, similar: float = 0.75, least: int = 4,
    long: int = 20, min_documents_long: int = 2,
) -> DataFrame:
    """Lines to remove: ``doc``, the digest of a row's id and text, and its ``lines``.

    A template is recurring if it is found in at least ``min_documents``
    documents, or in ``min_documents_long`` if its lines have ``long`` words or
    more. It stays in the one with the smallest id, unless the line there also
    belongs to a template that an earlier document has. A template is a line up
    to words with digits, or the lines of a leaf that agree in at least the
    share ``similar`` of their segments, the same for all. For lines with under
    ``least`` words free of digits, or with more words that have digits than
    others, only the same line counts, digits included. Blank lines are left
    alone, and so are null and empty texts.
    """

    def build():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            rows = [
                (doc, key, *path)
                for doc, key, text in zip(*(c.to_pylist() for c in batch.columns))
                for path in line_paths(text, leading, segments, least, long, min_documents, min_documents_long)
            ]
            if rows:
                yield dict(zip(("doc", "id", "line", "needed", "leaf", "exact", "segments"), zip(*rows)))

        return step

    lines = saved(map_batches(docs.select(_row_digest(id_col, text_col).alias("doc"), F.col(id_col).cast("long").alias("id"), F.col(text_col)), build, _LINES), "lines")

    # Most leaves have too few lines for a recurring template and end here. What lines are joined to is saved
    # before: then Spark sees the size of both sides and can split the lines of a very common leaf.
    leaves = saved(lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min("needed").alias("needed")).where("n >= needed").select("leaf"), "leaves")
    lines = saved(lines.join(leaves, "leaf", "left_semi"), "shared-lines")
    variants = saved(lines.groupBy("leaf", "exact").agg(F.first("segments").alias("segments"), F.min("needed").alias("needed"), F.count(F.lit(1)).alias("n")), "line-variants")
    same = variants.where("n >= needed").select("leaf", "exact", F.xxhash64("leaf", "exact").alias("template"))
    # Few lines share a block with another, and only those can share a template with open segments.
    near = _grouped(variants, fixed_blocks, similar).drop("template").dropDuplicates(["leaf", "exact"])
    alike = _grouped(near, open_templates, similar).select("leaf", "exact", "template").distinct()
    named = lines.join(saved(same.unionByName(alike), "templates"), ["leaf", "exact"]).select("doc", "id", "line", "needed", "template")
    spread = saved(
        named.groupBy("template", "doc").agg(F.min("id").alias("id"), F.min("needed").alias("needed")).groupBy("template")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("needed").alias("needed"), F.min(F.struct("id", "doc")).alias("first"))
        .where("documents >= needed").select("template", "first"), "recurring-templates"
    )
    return (
        named.join(spread, "template").where("doc != first.doc")
        .groupBy("doc").agg(F.collect_set("line").alias("lines"))
    )


def _grouped(variants: DataFrame, keys: Callable[[int, list[int], float], Iterator[int]], similar: float) -> DataFrame:
    """``variants`` with each ``template``, a group of two or more that share a key and stand for enough lines.

    Keys with the same members give the same template.
    """

    def build():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            rows = [(*row, key) for row in zip(*(c.to_pylist() for c in batch.columns)) for key in keys(row[0], row[2], similar)]
            if rows:
                yield dict(zip(("leaf", "exact", "segments", "needed", "n", "key"), zip(*rows)))

        return step

    keyed = saved(map_batches(variants.select("leaf", "exact", "segments", "needed", "n"), build, f"{_VARIANTS}, key bigint"), "line-keys")
    groups = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.sum("n").alias("lines"), F.min("needed").alias("needed"),
        F.xxhash64(F.first("leaf"), F.bit_xor("exact"), F.count(F.lit(1))).alias("template")
    ).where("members > 1 and lines >= needed")
    return keyed.join(groups.select("key", "template"), "key").drop("key")


def _row_digest(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with recurring lines cut from the text; every row and column stays.

    Options are those of ``template_lines``. A text all of whose lines recur
    becomes empty; a null text stays null.
    """
    cut = template_lines(docs, id_col, text_col, **options).select(F.col("doc").alias("cut_doc"), F.col("lines").alias("cut_lines"))
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n", -1), lambda _, i: ~F.array_contains("cut_lines", i)), "\n")
    text = F.when(F.col("cut_lines").isNull(), F.col(text_col)).otherwise(kept)
    # Hashing the small side spares a sort of all texts.
    joined = docs.join(cut.hint("shuffle_hash"), _row_digest(id_col, text_col) == F.col("cut_doc"), "left")
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without recurring lines."""
    return drop_template_lines(read_table(spark, base, "documents"))


def drop_recurring(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``docs`` without recurring lines; ``n_chars`` follows the new text."""
    return drop_template_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
