"""Fill-in-the-middle training texts from piece tables.

A document is a list of descriptors over two buffers that never change: its own
text and the sentinels. Two cuts split the text's descriptor into prefix, middle
and suffix. A form is a permutation of these three and the sentinels, and its
inverse gives the text back. Nothing is copied until a text is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import map_batches
from tessera.sources.tables import read_table

SENTINELS = (b"<P>", b"<S>", b"<M>")

#: Order of prefix (0), middle (1), suffix (2) and the sentinels <P> (3), <S> (4), <M> (5) in each form.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}


class PieceTable:
    """A text as descriptors (buffer, start, end) over immutable buffers."""

    def __init__(self, buffers: Sequence[bytes], pieces: Sequence[tuple[int, int, int]] | None = None):
        self.buffers = [memoryview(b) for b in buffers]
        self.pieces = list(pieces) if pieces is not None else [(i, 0, len(b)) for i, b in enumerate(buffers)]

    def cut(self, piece: int, at: int) -> None:
        """Split a descriptor ``at`` bytes after its start; either part may be empty."""
        buffer, start, end = self.pieces[piece]
        self.pieces[piece : piece + 1] = [(buffer, start, start + at), (buffer, start + at, end)]

    def arrange(self, order: Sequence[int]) -> PieceTable:
        """The same buffers with the descriptors in another order; those not named are left out."""
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def __iter__(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self:
            digest.update(part)
        return digest.hexdigest()


def unit_starts(text: bytes) -> np.ndarray:
    """Byte offsets of the units of a text: runs of A-Z and a-z, and single other characters."""
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 32) - np.uint8(97)) < 26
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def characters(part: memoryview) -> int:
    return int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))


def draws(key: object, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on ``key`` and ``seed`` alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return np.frombuffer(digest, ">u4")[:4].tolist()


def transformed(text: bytes, key: object, seed: int, plain: int, spm: int) -> tuple[int, str, int | None, int | None, PieceTable]:
    """Number of units, form, characters of prefix and middle, and the new text."""
    first, second, third, fourth = draws(key, seed)
    starts = unit_starts(text)
    n = len(starts)
    if not text or any(s in text for s in SENTINELS) or third % 100 >= 100 - plain:
        return n, "plain", None, None, PieceTable([text])
    form = "spm" if fourth % 100 < spm else "psm"
    begin, end = (int(starts[k]) if k < n else len(text) for k in sorted((first % (n + 1), second % (n + 1))))
    table = PieceTable([text, *SENTINELS])
    table.cut(0, end)
    table.cut(0, begin)
    prefix, middle, *_ = table
    return n, form, characters(prefix), characters(middle), table.arrange(FORMS[form])


def original(output: bytes, form: str) -> PieceTable:
    """The text that ``form`` turned into ``output``."""
    table = PieceTable([output])
    if form == "plain":
        return table
    order, at = FORMS[form], 0
    for place, part in enumerate(order[:-1]):
        # Sentinels stand at even places; the text between them holds none.
        end = at + len(SENTINELS[0]) if place % 2 == 0 else output.index(SENTINELS[order[place + 1] - 3], at)
        table.cut(place, end - at)
        at = end
    return table.arrange([order.index(part) for part in range(3)])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """Turn every whole text into a fill-in-the-middle example.

    Returns ``id_col``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and its ``output_sha256``, and
    ``restored_sha256``, the digest of the text rebuilt from ``output`` and
    ``form``. About ``plain`` percent of the texts stay as they are, and so do
    those that are empty or hold a sentinel; they have no prefix and middle. Of
    the others, ``spm`` percent begin with the suffix. Cuts and form depend on
    the id and ``seed`` alone, so repeated rows give the same result and a null
    id counts as an empty one. A null text is empty. Other columns are ignored.
    """

    def build():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            keys, rows = batch.column(0), []
            for key, text in zip(keys.to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                n, form, prefix, middle, table = transformed(text or b"", key, seed, plain, spm)
                output = table.text()
                rows.append((n, form, prefix, middle, output, table.sha256(), original(output, form).sha256()))
            n, form, prefix, middle, output, *digests = zip(*rows)
            yield dict(zip(names, (keys, n, form, prefix, middle, pa.array(output, pa.binary()).view(pa.string()), *digests)))

        return step

    names = [id_col, "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"]
    schema = (
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
        "output string, output_sha256 string, restored_sha256 string"
    )
    return map_batches(docs.select(id_col, text_col), build, schema)


def restore_texts(examples: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """``examples`` with the original ``text`` in place of ``output_col``; a null output gives a null text."""
    columns = [c for c in examples.columns if c != output_col]

    def build():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            forms, outputs = batch.column(form_col).to_pylist(), batch.column(output_col).cast(pa.binary()).to_pylist()
            texts = [None if o is None else original(o, f).text() for o, f in zip(outputs, forms)]
            yield {c: batch.column(c) for c in columns} | {"text": pa.array(texts, pa.binary()).view(pa.string())}

        return step

    schema = ", ".join(f"`{c}` {examples.schema[c].dataType.simpleString()}" for c in columns)
    return map_batches(examples, build, f"{schema}, text string")


def document_middles(spark: SparkSession, base: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, named by their digests."""
    return fill_in_middle(read_table(spark, base, "documents")).drop("output")
