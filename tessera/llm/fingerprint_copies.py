"""Near-duplicate texts by SimHash fingerprints and bit-sliced comparison.

A fingerprint has one bit for each bit of the shingle hashes: it is set if more
than half of the hashes have it set. Fingerprints that differ in few bits must
agree in most of their bytes, so each is filed under every choice of bytes that
may be left equal. Within such a bucket the other bytes are compared bit-sliced:
64 members lie side by side in one machine word for each bit, and a few bitwise
operations update all 64 distances of a fingerprint at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import map_batches, saved
from tessera.llm.components import connected_components
from tessera.sources.tables import read_table

_SEED = 42
_BYTES = 8


def shingle_hashes(text: str | None, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, repeats included, A-Z lower-cased.

    Fewer words make one shingle; no word makes none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    runs = [b" ".join(words)] if 0 < len(words) < length else map(b" ".join, zip(*(words[i:] for i in range(length))))
    return np.fromiter((xxhash.xxh64_intdigest(x, _SEED) for x in runs), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes; zero for none. Counts in blocks of bounded memory."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        block = np.unpackbits(hashes[i : i + 4096].astype("<u8").view(np.uint8).reshape(-1, _BYTES), axis=1, bitorder="little")
        counts += block.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id`` and the signed 64-bit ``print`` of every row."""

    def build():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            prints = np.array([majority_bits(shingle_hashes(t.as_py(), shingle)) for t in batch.column(1)], np.uint64)
            yield {"id": batch.column(0), "print": prints.view(np.int64)}

        return step

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), build, "id bigint, print bigint")


def close_lanes(rest: np.ndarray, bucket: np.ndarray, bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in one bucket whose ``rest`` differ in at most ``radius`` bits.

    ``bucket`` is sorted, ``bits`` is the width of ``rest``.
    """
    n = len(rest)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[first, n])
    blocks = -(-sizes // 64)
    lane = np.arange(n) - np.repeat(first, sizes)
    block_of_bucket = np.cumsum(blocks) - blocks
    word = np.repeat(block_of_bucket, sizes) + lane // 64
    # The position of each block's first lane.
    start = np.repeat(first, blocks) + 64 * (np.arange(blocks.sum()) - np.repeat(block_of_bucket, blocks))
    shift = (lane % 64).astype(np.uint64)
    # One word for each bit and block holds that bit of 64 members.
    planes = np.zeros((bits, int(blocks.sum())), np.uint64)
    used = np.zeros(planes.shape[1], np.uint64)
    np.bitwise_or.at(used, word, np.uint64(1) << shift)
    for b in range(bits):
        np.bitwise_or.at(planes[b], word, ((rest >> np.uint64(b)) & np.uint64(1)) << shift)
    left, right = [], []
    # A member meets the blocks up to its own; the others meet it.
    pairs = lane // 64 + 1
    step = max(1, int(4_000_000 // max(int(pairs.max()), 1)))
    for i in range(0, n, step):
        meets = pairs[i : i + step]
        row = np.repeat(np.arange(i, min(i + step, n)), meets)
        block = np.arange(len(row)) - np.repeat(np.cumsum(meets) - meets, meets) + np.repeat(word[i : i + step] - meets + 1, meets)
        # Carry-save counter: counter[k] has the lanes whose distance has bit k set.
        counter = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
        over = ~used[block]
        for b in range(bits):
            carry = planes[b][block] ^ (np.uint64(0) - ((rest[row] >> np.uint64(b)) & np.uint64(1)))
            for k, digit in enumerate(counter):
                counter[k], carry = digit ^ carry, digit & carry
            over |= carry | _above(counter, radius)
            if b % 4 == 3:  # a block is abandoned once every lane exceeds the radius
                alive = over != ~np.uint64(0)
                row, block, over, counter = row[alive], block[alive], over[alive], [c[alive] for c in counter]
        near = ~over
        # A member is near itself; clear that lane.
        own = block == word[row]
        near[own] &= ~(np.uint64(1) << shift[row[own]])
        while len(row):
            row, block, near = (x[near != 0] for x in (row, block, near))
            low = near & (np.uint64(0) - near)
            left.append(row)
            right.append(start[block] + np.log2(low.astype(np.float64)).astype(np.int64))
            near = near ^ low
    none = np.zeros(0, np.int64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` positions that each position reaches over the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def _above(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counted distance is greater than ``radius``."""
    above, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            above |= equal & counter[k]
            equal = equal & ~counter[k]
    return above


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has one row for each ``print`` and the ``node`` that stands for
    it. A pair that differs in ``radius`` bits agrees in all but ``radius``
    bytes. So every bucket holds at most ``256 ** radius`` fingerprints, and
    each pair meets in at least one.
    """
    free = list(combinations(range(_BYTES), radius))
    keys = F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(_signed(~sum(0xFF << 8 * byte for byte in bytes_)))).alias("key"))
        for i, bytes_ in enumerate(free)
    ])
    buckets = (
        prints.select("node", "print", F.explode(keys).alias("k"))
        .groupBy("k").agg(F.collect_list(F.struct("print", "node")).alias("members")).where(F.size("members") > 1)
        .select("k.band", "members")
    )

    def build():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            members = batch.column(1)
            flat = members.flatten()
            values = flat.field("print").to_numpy(zero_copy_only=False).view(np.uint64)
            nodes = flat.field("node").to_numpy(zero_copy_only=False)
            bucket = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
            bytes_ = np.array(free, np.uint64)[batch.column(0).to_numpy()[bucket]]
            rest = np.zeros(len(values), np.uint64)
            for k in range(radius):
                rest |= ((values >> (np.uint64(8) * bytes_[:, k])) & np.uint64(255)) << np.uint64(8 * k)
            # One link for each member, not one for each pair, connects a bucket.
            root = linked(len(rest), *close_lanes(rest, bucket, 8 * radius, radius))
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield {"a": nodes[tied], "b": nodes[root[tied]]}

        return step

    return map_batches(buckets, build, "a bigint, b bigint")


def _signed(value: int) -> int:
    return int(np.uint64(value & (2**64 - 1)).astype(np.int64))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that links of at most ``radius``
    differing bits lead to, the row's own included. Texts without words have
    fingerprint zero and are linked like any other. Rows with a null id get the
    component of their fingerprint, which is null if no row of it has an id.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = saved(prints.groupBy("print").agg(F.min("id").alias("node")), "nodes")
    roots = connected_components(near_links(nodes.where("node is not null"), radius))
    classes = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(classes, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Group every document with its near copies: three-word shingles, two bits."""
    return near_copies(read_table(spark, base, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, all columns unchanged: the one with the smallest id.

    Of repeated rows with one id a single row stays. Rows without an id stay.
    """
    groups = near_copies(docs)
    stay = groups.where("component_id = doc_id").select("doc_id").distinct()
    named = docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
