"""Write web records to WARC archives and read them back as chunks, however large a payload is.

A payload travels as rows of one record id and rising chunk numbers, never as a whole record in Python. The reader's
chunks carry the length and the SHA-1 digest of the payload up to their end, so a record's last chunk has those of all
of it. Of records with equal payloads one is stored; the others are revisit records that refer to it.

Each writing task rolls over to a new archive file at a given size. Files are named by attempt and listed in a manifest
table, so leftovers of failed or repeated attempts are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.storage import filesystem
from driftload.session import scratch_folder, written

CHUNK_BYTES = 1 << 20
# An archive file is closed once it holds this many bytes.
FILE_BYTES = 1 << 27
# Fast compression: archives are written once and read soon after.
COMPRESSION = 1
ID_PREFIX = "urn:record:"
DATE = "2026-01-01T00:00:00Z"
CHUNKS = "record string, record_type string, refers_to string, chunk bigint, is_last boolean, data binary, bytes_so_far bigint, digest_so_far string"


def base32_sha1(digest: bytes) -> str:
    """A SHA-1 digest in upper-case base32, as WARC headers write it."""
    return base64.b32encode(digest).decode()


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` (``id``, ``payload``) with ``size``, ``sha1`` and ``refers_to``, which names the smallest id with an equal
    payload of at least ``least_bytes``, or is null where the record itself is kept.

    Equal payloads are counted before rows are shuffled by digest, and the join on it is one that adaptive execution splits.
    """
    known = records.withColumns({"size": F.length("payload").cast("bigint"), "sha1": F.sha1("payload")})
    first = known.select("id", "sha1").groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n")
    is_copy = (F.col("size") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first"))
    return known.join(first, "sha1", "left").withColumn("refers_to", F.when(is_copy, F.col("first"))).drop("first")


class ArchiveWriter:
    """Writes gzipped WARC records, one gzip member each, to files of bounded size in one folder."""

    def __init__(self, folder: str, file_bytes: int):
        self.folder, self.file_bytes = folder, file_bytes
        self.system, self.root = filesystem(folder)
        self.sink, self.done = None, []

    def begin(self, key: int | None, url: str | None, size: int, digest: str, refers_to: int | None) -> None:
        """Open a record; ``add`` then takes its payload, none for a revisit."""
        if self.sink is None:
            self.name = f"{uuid.uuid4().hex}.warc.gz"
            self.system.create_dir(self.root, recursive=True)
            self.sink = self.system.open_output_stream(f"{self.root}/{self.name}", compression=None)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        revisit = refers_to is not None
        headers = [
            "WARC/1.1",
            f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{ID_PREFIX}{'' if key is None else key}>",
            f"WARC-Date: {DATE}",
            *([f"WARC-Target-URI: {''.join(url.split())}"] if url else []),
            f"WARC-Payload-Digest: sha1:{digest}",
            *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"] if revisit else []),
            "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http) + (0 if revisit else size)}",
        ]
        self.member = gzip.GzipFile(fileobj=self.sink, mode="wb", compresslevel=COMPRESSION, mtime=0, filename="")
        self.member.write("\r\n".join(headers).encode() + b"\r\n\r\n" + http)

    def add(self, data: bytes) -> None:
        self.member.write(data)

    def end(self) -> None:
        self.member.write(b"\r\n\r\n")
        self.member.close()
        if self.sink.tell() >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.sink is not None:
            self.done.append((f"{self.folder}/{self.name}", self.sink.tell()))
            self.sink.close()
            self.sink = None


def write_archives(records: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, file_bytes: int = FILE_BYTES, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``records`` (``id bigint``, ``url string``, ``payload binary``) below ``folder``; the manifest ``(path, bytes)``.

    A null payload is empty. A record without an id is written without one and is never referred to.
    """
    marked = mark_revisits(records.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")), least_revisit_bytes)
    stored = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes) - 1, F.lit(0))
    chunks = marked.select(
        "id", "url", "size", "sha1", "refers_to", F.explode(F.sequence(F.lit(0), last)).alias("chunk"), last.alias("last"), "payload"
    ).select(
        "id", "url", "size", "sha1", "refers_to", "chunk", "last",
        F.when(F.col("refers_to").isNull(), F.substring("payload", (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))).alias("data"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArchiveWriter(folder, file_bytes)
        for batch in batches:
            for key, url, size, sha1, refers_to, chunk, last, data in zip(*(c.to_pylist() if n != "data" else c for n, c in zip(batch.schema.names, batch.columns, strict=True)), strict=True):
                if chunk == 0:
                    out.begin(key, url, size, base32_sha1(bytes.fromhex(sha1)), refers_to)
                out.add(data.as_py() or b"")
                if chunk == last:
                    out.end()
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in out.done], pa.string()), pa.array([n for _, n in out.done], pa.int64())], ["path", "bytes"])

    return written(chunks.mapInArrow(run, "path string, bytes bigint"), "archive-manifest")


def _headers(source: io.BufferedIOBase) -> dict[str, str] | None:
    """The header lines up to the next empty line, by lower-case name; None at the end of the file."""
    first = source.readline()
    while first in (b"\r\n", b"\n"):
        first = source.readline()
    if not first:
        return None
    found = {"": first.decode("utf-8", "replace").strip()}
    while (line := source.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(source: io.BufferedIOBase, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of every response and revisit record, in the order of ``CHUNKS``; at least one each.

    A revisit's one chunk is empty and has the length and digest that its headers give for the payload.
    """
    while (headers := _headers(source)) is not None:
        if not headers[""].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {headers['']!r}")
        left = int(headers["content-length"])
        kind = headers["warc-type"]
        if kind not in ("response", "revisit"):
            while left and (data := source.read(min(left, chunk_bytes))):
                left -= len(data)
            continue
        name = headers["warc-record-id"].strip("<>")
        began = source.tell()
        http = _headers(source) if left else {}
        left -= source.tell() - began
        if kind == "revisit":
            yield name, kind, headers.get("warc-refers-to", "").strip("<>") or None, 0, True, b"", int(http.get("content-length", 0)), headers["warc-payload-digest"].removeprefix("sha1:")
            continue
        digest, size, chunk = hashlib.sha1(usedforsecurity=False), 0, 0
        while True:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {name} is cut off")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            yield name, kind, None, chunk, not left, data, size, base32_sha1(digest.digest())
            chunk += 1
            if not left:
                break
        if (said := headers.get("warc-payload-digest", "").removeprefix("sha1:")) and said != base32_sha1(digest.digest()):
            raise ValueError(f"record {name} doesn't match its digest")


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table (``CHUNKS``) of all archives whose ``path`` the manifest lists.

    Without ``with_data`` the chunks are read and digested, but their bytes aren't handed on.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.string()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for path in paths.column(0).to_pylist():
                system, at = filesystem(path)
                held, size = [], 0
                with system.open_input_stream(at, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) as source:
                    for row in read_records(source, chunk_bytes):
                        held.append(row if with_data else (*row[:5], None, *row[6:]))
                        size += 200 + len(held[-1][5] or b"")
                        if size >= 8 * chunk_bytes:
                            yield batch(held)
                            held, size = [], 0
                if held:
                    yield batch(held)

    # Adaptive execution merges small partitions, but not those of a stated number: each archive is a task of its own.
    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(run, CHUNKS)


def record_number(name: str) -> F.Column:
    """The id within a record's name; null if it has none."""
    return F.substring_index(name, ":", -1).try_cast("bigint")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page's HTML, read the archives back, and report each record's payload and what it revisits."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(F.col("page_id").cast("bigint").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    chunks = read_archives(write_archives(pages, scratch_folder(spark, "archives")), with_data=False)
    return chunks.where("is_last").select(
        record_number("record").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", record_number("refers_to").alias("refers_to")
    )
