"""Packing of tokenised documents into fixed-length sequences.

How pieces share sequences depends on their lengths alone, and there are only
as many lengths as a sequence has tokens. So the plan is made for counts of
lengths, a table whose size does not grow with the corpus: first the
Martello-Toth reduction fixes sets that are at least as good as any other choice
for their largest piece, then best fit places the rest. Every piece finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import map_batches, saved
from tessera.sources.tables import read_table

#: With so many words known, a task forgets each further one after its batch.
_REMEMBERED = 400_000


class WordEncoder:
    """Token ids of texts, each word encoded once.

    For tokenizers that drop white space and part letters from the punctuation
    after them. Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, model: str):
        self.tokenizer, self.known = Tokenizer.from_str(model), {}
        form = json.loads(model)
        suffix = form["model"].get("end_of_word_suffix")
        self.lower = '"Lowercase"' in json.dumps(form.get("normalizer"))
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        before = len(self.known)
        self._learn(set().union(*split).difference(self.known))
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if before > _REMEMBERED:  # the first words seen are the frequent ones
            for word in list(islice(reversed(self.known), len(self.known) - before)):
                del self.known[word]
        return out

    def _learn(self, new: set[bytes]) -> None:
        known, plain, marked, other = self.known, set(), [], set()
        for word in new:
            core = word.rstrip(b".,;:!?")
            if core.decode().isalpha():
                tail = word[len(core) :]
                core = core.lower() if self.lower else core
                plain.add(core)
                if core != word:
                    marked.append((word, core, tail))
                if tail:
                    other.add(tail)
            else:
                other.add(word)
        # Words of letters are encoded together: each ends with the only token that can end a word.
        letters = list(plain.difference(known))
        for i in range(0, len(letters), 2000):
            some = letters[i : i + 2000]
            ids = np.array(self._ids([b" ".join(some)])[0], "<u4")
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                known.update(zip(some, (data[a:b] for a, b in zip([0, *ends], ends))))
            else:  # a letter that turns into several characters in lower case
                other.update(some)
        rest = list(other.difference(known))
        known.update(zip(rest, (np.array(ids, "<u4").tobytes() for ids in self._ids(rest))))
        known.update((word, known[core] + (known[tail] if tail else b"")) for word, core, tail in marked)

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(model)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document and an ``end_id``, cut into pieces of at most ``length``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). A null or
    empty text gives one piece with the ``end_id`` alone. The file is read on
    the driver and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end, width = np.array([end_id], "<u4").tobytes(), 4 * length

    def build():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(model.value)

        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            rows = [
                (key, at // width, at // 4, len(ids[at : at + width]) // 4, ids[at : at + width])
                for key, body in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()))
                for ids in (body + end,)
                for at in range(0, len(ids), width)
            ]
            yield dict(zip((id_col, "piece", "start", "length", "ids"), zip(*rows)))

        return step

    schema = f"`{id_col}` bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), build, schema)


@dataclass
class Pattern:
    """``copies`` sequences that all hold the same runs of (length, number)."""

    copies: int
    runs: list[tuple[int, int]] = field(default_factory=list)


def reduce_dominated(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fix sets that some best packing is sure to contain, and take them out of ``counts``.

    For the largest piece, a set dominates if every other set that fits beside
    the piece could be swapped for it: the piece alone if nothing fits; the
    largest partner that fits, if no two others fit or it fills the sequence;
    and the largest partner with the next that fits, if no three others fit and
    no pair has a larger second piece.
    """
    fixed: list[Pattern] = []
    for size in range(capacity, 0, -1):
        while counts[size]:
            counts[size] -= 1
            room = capacity - size
            partner = _largest(counts, room)
            smallest = _smallest(counts, 3)
            if not partner:
                chosen = [size]
            elif partner == room or len(smallest) < 2 or sum(smallest[:2]) > room:
                chosen = [size, partner]
            else:
                counts[partner] -= 1
                second = _largest(counts, room - partner)
                counts[partner] += 1
                above = _smallest(counts, 2, second + 1)
                if second and (len(smallest) < 3 or sum(smallest) > room) and (len(above) < 2 or sum(above) > room):
                    chosen = [size, partner, second]
                else:
                    counts[size] += 1
                    break
            counts[size] += 1
            # The same set dominates as long as its pieces last.
            runs = [(s, chosen.count(s)) for s in dict.fromkeys(chosen)]
            copies = int(min(counts[s] // n for s, n in runs))
            for s, n in runs:
                counts[s] -= copies * n
            fixed.append(Pattern(copies, runs))
    return fixed


def _largest(counts: np.ndarray, room: int) -> int:
    """The largest length up to ``room`` that is left; 0 for none."""
    found = np.flatnonzero(counts[1 : room + 1])
    return int(found[-1]) + 1 if len(found) else 0


def _smallest(counts: np.ndarray, number: int, least: int = 1) -> list[int]:
    """The lengths of the ``number`` smallest pieces of at least ``least``, fewer if there are not as many."""
    out: list[int] = []
    for s in np.flatnonzero(counts[least:])[:number]:
        out += [int(s) + least] * int(min(counts[s + least], number - len(out)))
    return out[:number]


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each piece goes where the least room is left.

    Sequences with the same content are one pattern, and all pieces of a length
    that go to like sequences are placed in one step.
    """
    open_: list[tuple[int, int, Pattern]] = []  # by room, then age
    age = count()
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            at = bisect_left(open_, (size, -1))
            if at == len(open_):
                copies = max(1, left // (capacity // size))
                insort(open_, (capacity, next(age), Pattern(copies)))
                continue
            room, _, pattern = open_.pop(at)
            each = min(room // size, left)
            copies = min(pattern.copies, left // each)
            if copies < pattern.copies:
                insort(open_, (room, next(age), Pattern(pattern.copies - copies, list(pattern.runs))))
            insort(open_, (room - each * size, next(age), Pattern(copies, [*pattern.runs, (size, each)])))
            left -= copies * each
    return [p for *_, p in open_ if p.runs]


def slots(patterns: list[Pattern]) -> pd.DataFrame:
    """Where the pieces of each length go, by their rank: one row for each run of each pattern."""
    rows, used, sequence = [], {}, 0
    for p in patterns:
        offset = 0
        for size, number in p.runs:
            first = used.get(size, 0)
            rows.append((size, first, number, sequence, offset))
            used[size] = first + number * p.copies
            offset += size * number
        sequence += p.copies
    return pd.DataFrame(rows, columns=["length", "first", "number", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in as few sequences as best fit finds.

    ``length`` has to lie between 1 and ``capacity``. The other columns pass
    through. Pieces of one length are alike, so any of them may take any of
    their places. No pieces give no sequences.
    """
    columns = pieces.columns

    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(capacity + 1, np.int64)
        for frame in frames:
            rank = frame.groupby("length").cumcount().to_numpy() + seen[frame["length"]]
            seen += np.bincount(frame["length"], minlength=capacity + 1)
            yield frame.assign(pack_part=TaskContext.get().partitionId(), pack_rank=rank)

    # Ranks count within a task; the tasks' totals, not the pieces, make them global.
    # Pieces are saved first, so that no task holds both a tokenizer and a process that counts.
    ranked = saved(saved(pieces, "pieces").mapInPandas(numbered, f"{_ddl(pieces)}, pack_part int, pack_rank bigint"), "ranked-pieces")
    totals = ranked.groupBy("length", "pack_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("pack_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("length", "pack_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    counts = np.zeros(capacity + 1, np.int64)
    for row in totals.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        counts[row["length"]] = row["n"]
    table = slots(reduce_dominated(counts, capacity) + best_fit(counts, capacity))
    plan = pieces.sparkSession.sparkContext.broadcast({k: table[k].to_numpy(np.int64) for k in table})

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        t, size, r = plan.value, length.to_numpy(), rank.to_numpy()
        # Slots are ordered by length and first rank, so one search over both finds the slot.
        wide = np.int64(1) << 50
        at = np.searchsorted(t["length"] * wide + t["first"], size * wide + r, side="right") - 1
        inside = r - t["first"][at]
        return pd.DataFrame({
            "sequence_id": t["sequence"][at] + inside // t["number"][at],
            "offset": t["offset"][at] + inside % t["number"][at] * size,
        })

    return (
        ranked.join(earlier, ["length", "pack_part"])
        .withColumn("place", place("length", F.col("pack_rank") + F.col("earlier")))
        .select(*columns, "place.sequence_id", "place.offset")
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def packed(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pack whole documents into sequences of 2048 tokens, naming each piece by the CRC-32 of its ids."""
    pieces = token_pieces(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack ``docs`` with the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return packed(docs, os.environ["TOKENIZER_DIR"])


def document_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; the tokenizer lies in ``tokenizer_dir``, by default the folder ``TOKENIZER_DIR`` names."""
    return packed(read_table(spark, base, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
