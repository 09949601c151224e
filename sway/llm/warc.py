"""WARC archives as a Spark data source, and archives of pages without repeated payloads.

Reading plans one partition per stretch of a file, applies predicates on the
record type and other headers while it parses the headers, and passes over the
payloads of records that are not wanted without decoding them.  Writing puts
one file per task and, once all tasks are done, a list of the files and of the
places where they can be split.  Files of lost or repeated tasks are on no
list, so nobody reads them.

Payloads are HTTP responses with a gzip body.  A revisit has no body; its
headers name the record with the same payload.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from sway.operators.skew import salted_join

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "WARC-Payload-Length",
}
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a local path or a URI."""
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str | int | None], payload: bytes | None) -> bytes:
    """One archive record; empty headers are left out, and no payload makes an empty block."""
    block = b"" if payload is None else HTTP + gzip.compress(payload, 1, mtime=0)
    lines = [f"{k}: {re.sub(r'[\x00-\x1f]+', ' ', str(v))}\r\n" for k, v in headers.items() if v is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@dataclass
class Stretch(InputPartition):
    """Bytes of a file that begin and end with a record."""

    path: str
    start: int
    end: int | None


@dataclass
class Written(WriterCommitMessage):
    stretches: list[tuple[str, int, int]]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self.folder)
        system.create_dir(folder, recursive=True)
        name, splits, at = f"{uuid.uuid4().hex}.warc", [0], 0
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with system.open_output_stream(f"{folder}/{name}") as out:
            for batch in iterator:
                for row in map(dict, zip(*[[(n, v.as_py()) for v in c] for n, c in zip(batch.schema.names, batch.columns)])):
                    headers = {HEADERS[k]: row[k] for k in HEADERS} | {"WARC-Date": now}
                    if row["record_type"] == "revisit":
                        headers["WARC-Profile"] = SAME_PAYLOAD
                    if row["payload"] is not None:
                        headers |= {"WARC-Payload-Digest": digest(row["payload"]), "WARC-Payload-Length": len(row["payload"]), "Content-Type": "application/http; msgtype=response"}
                    data = record(headers, row["payload"])
                    out.write(data)
                    at += len(data)
                    if at - splits[-1] >= SPLIT_BYTES:
                        splits.append(at)
        return Written([(name, a, b) for a, b in zip(splits, [*splits[1:], at]) if b > a])

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = open_folder(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/_{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([s for m in messages if m for s in m.stretches]).encode())


class WarcReader(DataSourceReader):
    """Option ``payload=false`` leaves every payload undecoded; its length and digest then come from the headers."""

    def __init__(self, folder: str, payload: bool):
        self.folder, self.payload = folder, payload
        self.wanted: list[tuple[str, Callable[[str], bool]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        tests = {
            EqualTo: lambda f: lambda x: x == f.value,
            In: lambda f: lambda x: x in f.value,
            StringStartsWith: lambda f: lambda x: x.startswith(f.value),
            IsNotNull: lambda f: lambda x: True,
        }
        # Sizes and digests of decoded payloads are computed, and headers of other origin may differ from them.
        computed = {"payload_bytes", "payload_digest"} if self.payload else {"payload_bytes"}
        for f in filters:
            column = f.attribute[0]
            if type(f) in tests and column in HEADERS.keys() - computed:
                self.wanted.append((HEADERS[column], tests[type(f)](f)))
            else:
                yield f

    def partitions(self) -> list[Stretch]:
        system, folder = open_folder(self.folder)
        files = system.get_file_info(fs.FileSelector(folder))
        lists = [f.path for f in files if re.search(r"/_[0-9a-f]{32}\.json$", f.path)]
        if not lists:  # an archive from elsewhere
            return [Stretch(f.base_name, 0, None) for f in files if re.search(r"\.warc(\.gz)?$", f.path)]
        return [Stretch(*s) for path in lists for s in json.loads(system.open_input_stream(path).read())]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(self.folder)
        kinds = {**{k: pa.string() for k in HEADERS}, "payload_bytes": pa.int64(), "payload": pa.binary()}
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in kinds.items()], [*kinds])

        with system.open_input_file(f"{folder}/{partition.path}") as raw:
            raw.seek(partition.start)
            file = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            for row in self._records(file, partition.end):
                rows.append(row)
                size += len(row["payload"] or b"") + 200
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        yield batch()

    def _records(self, file: io.BufferedIOBase, end: int | None) -> Iterator[dict[str, str | int | bytes | None]]:
        while (end is None or file.tell() < end) and (head := read_head(file)):
            length = int(head.pop("Content-Length", 0))
            row = {k: head.get(name) for k, name in HEADERS.items()} | {"payload": None}
            row["payload_bytes"] = None if row["payload_bytes"] is None else int(row["payload_bytes"])
            if not all(name in head and test(head[name]) for name, test in self.wanted):
                file.seek(length + 4, 1)
                continue
            if self.payload and length:
                payload = decoded(file.read(length), head.get("Content-Type", ""))
                row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}
                file.seek(4, 1)
            else:
                file.seek(length + 4, 1)
            yield row


def read_head(file: io.BufferedIOBase) -> dict[str, str]:
    """Headers of the next record; none at the end of the file.

    It never goes back, as a compressed file would then be read again from its start.
    """
    lines = []
    while line := file.readline():
        if line.strip():
            lines.append(line.decode("utf-8", "replace"))
        elif lines:
            return {k: v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    return {}


def decoded(block: bytes, kind: str) -> bytes:
    """Payload of a record's block: the body of an HTTP message, or else the whole block."""
    if not kind.startswith("application/http"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    return zlib.decompress(body, 31) if re.search(rb"(?i)\r\ncontent-encoding: *gzip", head) else body


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema: object, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session, and let it hand predicates to Python data sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive records of ``pages`` (``page_id, url, html``).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id is a response, and the others
    revisit it.  A row that repeats a response is a response too.  A null ``html`` counts as empty.
    """
    texts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    texts = texts.withColumn("_key", F.sha2("payload", 256))
    groups = texts.groupBy("_key").agg(F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_pages"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    again = (F.length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return salted_join(texts, groups, ["_key"], "_pages", "page_id").select(
        name("page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(again, name("_first")).alias("refers_to"),
        F.when(again, F.col("payload")).alias("_same"),
        F.when(~again, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages`` to a new archive, each payload once."""
    register(pages.sparkSession)

    @F.arrow_udf("string")
    def label(payloads: pa.Array) -> pa.Array:
        return pa.array([digest(p.as_py()) if p.is_valid else None for p in payloads], pa.string())

    page_records(pages, least_bytes).select(
        "record_id", "record_type", "target_uri", "refers_to", label("_same").alias("payload_digest"),
        F.length("_same").cast("long").alias("payload_bytes"), "payload",
    ).write.format("warc").mode("append").save(folder)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` in ``folder`` and list what the archive holds, a row per page.

    Sizes and digests of responses are those of the payloads read back.
    """
    archive_pages(pages, folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.+)>$", 1)
    kind = pages.schema["page_id"].dataType
    number = lambda c: F.when(page(c) != "", page(c)).cast(kind)
    return pages.sparkSession.read.format("warc").load(folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
