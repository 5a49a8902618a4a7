"""WARC archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames with a few records each. A
skippable frame at its end holds the seek table: the compressed and the plain
size of every frame. The index names for each record its bundle, its frame and
its place in the frame, so one record is read by unpacking one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import map_batches, saved
from tessera.session import scratch_path
from tessera.sources.tables import read_table

# The seekable format: a skippable frame, then 4-byte sizes and a 9-byte footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Frames that one task reads.
_FRAMES_A_TASK = 16
INDEX = "bundle string, frame int, start int, length int, record_id bigint"


def record(record_id: int | None, uri: str | None, digest: str, size: int, refers_to: int | None, payload: bytes | None) -> bytes:
    """One WARC/1.1 record. A revisit has no payload, but the digest and size of the payload it repeats."""
    headers = [
        ("WARC-Type", "response" if payload is not None else "revisit"),
        ("WARC-Record-ID", _urn(record_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", "".join((uri or "").splitlines())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("X-Payload-Length", str(size)),
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", str(len(payload or b""))),
    ]
    if payload is None:
        headers += [("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", _urn(refers_to))]
    head = "".join(f"{k}: {v}\r\n" for k, v in headers)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + (payload or b"") + b"\r\n\r\n"


def _urn(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def _id(urn: str) -> int | None:
    value = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


class BundleWriter:
    """Writes records to one new file, frame by frame."""

    def __init__(self, path: str, frame_bytes: int, level: int = 3):
        files, inner = fs.FileSystem.from_uri(path)
        self.path, self.out = path, files.open_output_stream(inner, compression=None)  # else the name decides
        self.frame_bytes, self.packer = frame_bytes, zstandard.ZstdCompressor(level=level)
        self.sizes: list[tuple[int, int]] = []
        self.frame = bytearray()

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Frame number, start in the frame and length of the record."""
        if self.frame and len(self.frame) + len(data) > self.frame_bytes:
            self._flush()
        place = len(self.sizes), len(self.frame), len(data)
        self.frame += data
        return place

    def _flush(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        files, inner = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(inner)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, plain in sizes:
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)

    def close(self) -> None:
        self.file.close()


def _uri(folder: str) -> str:
    return folder if ":/" in folder else f"file://{folder}"


def write_bundles(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least: int = 100, frame_bytes: int = 1 << 20, bundle_bytes: int = 256 << 20,
) -> DataFrame:
    """Write every row as a record under ``folder``, which all executors share, and return the index.

    Of rows with equal payloads of at least ``least`` bytes the one with the
    smallest id is a response and the others are revisits that refer to it; rows
    that repeat its id are responses too. Null payloads are empty. The index has
    one row for each record, with the columns of ``INDEX``. Every attempt of a
    task writes files of its own and only those of finished tasks are in the
    index, so a lost executor leaves no half-written bundle in it.
    """
    body = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    repeated = saved(
        rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.col("digest").alias("shared"), "first"), "repeated-payloads"
    )
    # Small payloads have no partner; their ids spread them over the tasks.
    shared = F.when(F.col("size") >= least, F.col("digest")).otherwise(F.concat_ws("-", F.lit("small"), "id", "url"))
    told = rows.join(repeated, shared == F.col("shared"), "left").withColumn("revisit", F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
    root = _uri(folder)
    if root.startswith("file://"):
        fs.LocalFileSystem().create_dir(root.removeprefix("file://"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, places, written = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if writer is None:
                    writer = BundleWriter(f"{root}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                data = record(row["id"], row["url"], row["digest"], row["size"], row["first"], row["payload"])
                places.append((writer.path, *writer.add(data), row["id"]))
                written += len(data)
                if written >= bundle_bytes:
                    writer.close()
                    yield _index_rows(places)
                    writer, places, written = None, [], 0
        if writer is not None:
            writer.close()
            yield _index_rows(places)

    kept = told.select("id", "url", "digest", "size", F.when(F.col("revisit"), F.col("first")).alias("first"), F.when(~F.col("revisit"), F.col("payload")).alias("payload"))
    return saved(kept.mapInArrow(run, INDEX), "archive-index")


def _index_rows(places: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, t) for column, t in zip(zip(*places), types)], names=["bundle", "frame", "start", "length", "record_id"]
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records back from their bundles, each frame once.

    Returns ``record_id``, ``record_type``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest`` and ``refers_to``. The size and digest
    of a response are measured on what was read; a mismatch with its header
    stops the job.
    """
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("places"))
    # The index is small beside the archives, so its own size must not decide how many tasks read them.
    tasks = index.select("bundle", "frame").distinct().count() // _FRAMES_A_TASK + 1

    def build():
        def step(batch: pa.RecordBatch) -> Iterator[dict]:
            for row in batch.to_pylist():
                reader = BundleReader(row["bundle"])
                data = reader.frame(row["frame"])
                reader.close()
                yield _columns([_told(data[p["start"] : p["start"] + p["length"]]) for p in row["places"]])

        return step

    schema = "record_id bigint, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"
    return map_batches(frames.repartition(tasks, "bundle", "frame"), build, schema)


def _told(data: bytes) -> dict:
    headers, payload = parse_record(data)
    response = headers["WARC-Type"] == "response"
    stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    digest = hashlib.sha256(payload).hexdigest() if response else stated
    if digest != stated:
        raise ValueError(f"payload of record {headers['WARC-Record-ID']} is damaged")
    return {
        "record_id": _id(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"], "payload": payload if response else None,
        "payload_bytes": len(payload) if response else int(headers["X-Payload-Length"]), "payload_digest": digest,
        "refers_to": None if response else _id(headers["WARC-Refers-To"]),
    }


def _columns(rows: list[dict]) -> dict[str, list]:
    return {name: [row[name] for row in rows] for name in rows[0]}


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, then report every record as the archives give it back."""
    index = write_bundles(read_table(spark, base, "pages"), scratch_path(spark, "archive"))
    return read_records(index).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
