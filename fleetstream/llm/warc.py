"""Web archives as a Spark data source, and deduplicated archiving of pages.

``spark.dataSource.register(WarcSource)`` makes the format ``warc`` readable and
writable. Every record is two gzip members, its header lines and its block, each with
the "sl" extra field that gives its packed length. So a reader takes in the header lines
and steps over blocks that nobody asked for without unpacking them. Archives of other writers,
packed or plain, are read from start to end.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from fleetstream.session import cut_lineage, long_rows, scratch_path

#: Columns, with the header line that holds each; payload columns come from the block.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
SUFFIX = ".warc.gz"
#: A file is closed, and the next begun, once it holds this many bytes.
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20

_GZIP = struct.Struct("<4sIBBH2sHII")  # magic and flags, time, extra flags, system, extra length; "sl", 8, packed, plain


def _pack(data: bytes) -> bytes:
    """One gzip member with its own packed and plain length in the "sl" field."""
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    tail = struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    size = _GZIP.size + len(body) + len(tail)
    return _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(data)) + body + tail


def _next_member(file, wanted: bool = True) -> bytes | None:
    """The next member unpacked, b"" if it is stepped over, None at the end of the file."""
    head = file.read(_GZIP.size)
    if not head:
        return None
    size = _GZIP.unpack(head)[-2]
    if not wanted:
        file.seek(size - _GZIP.size, 1)
        return b""
    return zlib.decompress(file.read(size - _GZIP.size)[:-8], -15)


def _header_lines(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines())
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _own_records(file) -> Iterator[tuple[dict[str, str], Callable[[bool], bytes]]]:
    """Header lines of each record, and a function that must be called to take in or step over its block."""
    while (head := _next_member(file)) is not None:
        yield _header_lines(head), lambda wanted: (_next_member(file, wanted) or b"")[:-4]


def _other_records(file) -> Iterator[tuple[dict[str, str], Callable[[bool], bytes]]]:
    """The same for an archive in plain text or whole gzip members."""
    while line := file.readline():
        if not line.strip():  # between records
            continue
        head = b""
        while (line := file.readline()).strip():
            head += line
        lines = _header_lines(head)
        yield lines, lambda wanted, size=int(lines["content-length"]): file.read(size)


def _records(file) -> Iterator[tuple[dict[str, str], Callable[[bool], bytes]]]:
    start = file.read(_GZIP.size)
    file.seek(0)
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
        return _own_records(file)
    return _other_records(gzip.open(file) if start[:2] == b"\x1f\x8b" else io.BufferedReader(file))


@dataclass
class WrittenFiles(WriterCommitMessage):
    paths: list[str]


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's rows to files of its own, which get their final names when all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        paths: list[str] = []
        file = None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or file.tell() > FILE_BYTES:
                    if file is not None:
                        file.close()
                    paths.append(f"{root}/{uuid.uuid4().hex}{SUFFIX}.open")
                    file = store.open_output_stream(paths[-1], compression=None)
                file.write(_record(row))
        if file is not None:
            file.close()
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    # A line break inside a value would end its header line.
    lines = [f"{name}: {' '.join(row[c].split())}" for c, name in HEADERS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += [f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return _pack("\r\n".join(["WARC/1.1", *lines, "", ""]).encode()) + _pack(block + b"\r\n\r\n")


class WarcReader(DataSourceReader):
    """Reads one file per task; blocks are only unpacked if a payload column is asked for."""

    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.columns = schema.names
        self.allowed: dict[str, set] = {}

    def partitions(self) -> list[ArchiveFile]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        return [ArchiveFile(f.path) for f in found if f.is_file and f.path.endswith((SUFFIX, ".warc"))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows: list[dict] = []
        held = 0
        with store.open_input_file(partition.path) as file:
            for lines, take in _records(file):
                row: dict = {c: lines.get(name.lower()) for c, name in HEADERS.items()}
                wanted = all(row[c] in values for c, values in self.allowed.items())
                payload_wanted = wanted and any(c.startswith("payload") and c not in row for c in self.columns)
                block = take(payload_wanted)
                if not wanted:
                    continue
                if payload_wanted:
                    http, payload = b"", block
                    if lines.get("content-type", "").startswith("application/http"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                    length = _header_lines(http).get("content-length", "")
                    row["payload_length"] = int(length) if length.isdigit() else len(payload)
                    row["payload"] = None if row["record_type"] == "revisit" else payload
                rows.append({c: row.get(c) for c in self.columns})
                held += len(block or b"") + 200
                if held > BATCH_BYTES:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_pylist(rows, pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns]))


class FilteringWarcReader(WarcReader):
    """Also takes over equality tests on header columns, so that other records are stepped over."""

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            column = f.attribute[0]
            if isinstance(f, (EqualTo, In)) and column in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.allowed[column] = self.allowed.get(column, values) & values
            else:
                yield f


class WarcSource(DataSource):
    """The format ``warc``: option ``path`` names a folder on any storage that Arrow reaches.

    Give ``schema`` a subset of the columns to leave payloads packed. With option
    ``pushdown`` set to true, which needs ``spark.sql.python.filterPushdown.enabled``, tests for
    equality on header columns are applied before anything is unpacked.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        filtering = self.options.get("pushdown", "false").lower() == "true"
        return (FilteringWarcReader if filtering else WarcReader)(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of all archives in a folder. ``columns`` is the part of the schema to read."""
    spark.dataSource.register(WarcSource)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    return spark.read.format("warc").schema(columns).option("pushdown", pushdown).load(path)


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 100, page_id: str = "page_id", url: str = "url",
                  html: str = "html") -> None:
    """Append one record per page to the archives in ``path``.

    Of pages with equal payloads of at least ``min_bytes``, that with the smallest id is a
    response, and the others are revisits that refer to it and hold no payload. A null
    page is an empty payload. Rows that repeat the smallest id are responses too; rows
    without an id are responses that nothing refers to.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("target_uri"), payload.alias("payload"))
    rows = rows.select("id", "target_uri", "payload", F.sha2("payload", 256).alias("digest"),
                       F.length("payload").cast("long").alias("payload_length"))
    copied = rows.where(F.col("payload_length") >= min_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("id").alias("n")).where(F.col("n") > 1)
    # Written first, so that Spark knows its size when it plans the join with the pages.
    copied = cut_lineage(copied.select(F.col("digest").alias("copied"), "first"), "copied-pages")
    revisit = F.col("id") > F.col("first")
    named = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    records = rows.join(copied, F.col("digest") == F.col("copied"), "left").select(
        F.coalesce(named(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, named(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_length",
        F.when(revisit, None).otherwise(F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and read the archives back: payload size, digest and kind of each record."""
    path = scratch_path(spark, "page-archives")
    archive_pages(long_rows(spark).read.parquet(f"{root}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    digest = F.when(F.col("record_type") == "revisit", F.substr("payload_digest", F.lit(8))).otherwise(F.sha2("payload", 256))
    return read_archives(spark, path).select(
        page(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", page(F.col("refers_to")).alias("refers_to"))
