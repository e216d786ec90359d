"""WARC web archives as a Spark data source, and pages archived with repeated payloads stored once."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringContains,
    StringStartsWith, WriterCommitMessage,
)

from riskframe.llm.store import table
from riskframe.session import new_job_dir

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string,"
    " payload_bytes bigint, payload binary"
)
#: Columns that a record's own header gives, so that filters on them can skip its payload.
HEADERS = {
    "record_type": b"warc-type", "record_id": b"warc-record-id", "target_uri": b"warc-target-uri", "date": b"warc-date",
    "refers_to": b"warc-refers-to", "payload_digest": b"warc-payload-digest",
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20


def _files(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: a row per record of every ``.warc`` and ``.warc.gz`` file.

    Option ``payload`` (default true): false leaves that column null and skips
    the bytes.  Writing takes the columns ``record_id``, ``target_uri``,
    ``payload``, ``payload_digest``, ``payload_bytes`` and ``refers_to``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    """One partition per file; headers first, payloads only of records that pass the pushed filters."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "starts", StringContains: "contains", IsNotNull: "filled"}
        for f in filters:
            kind = kinds.get(type(f))
            if kind and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], kind, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, root = _files(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        files = sorted(i.path for i in found if i.is_file and i.path.endswith((".warc", ".warc.gz")) and not i.base_name.startswith((".", "_")))
        return [ArchiveFile(p) for p in files] or [ArchiveFile("")]

    def wanted(self, values: dict[str, str | None]) -> bool:
        """Whether a record passes the pushed filters; a missing header fails them, as null does."""
        checks: dict[str, Callable] = {
            "equal": lambda v, x: v == x, "in": lambda v, x: v in x, "starts": lambda v, x: v.startswith(x),
            "contains": lambda v, x: x in v, "filled": lambda v, x: True,
        }
        return all(values[c] is not None and checks[kind](values[c], x) for c, kind, x in self.tests)

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, _ = _files(self.path)
        schema = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        with system.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            for row in self.records(io.BufferedReader(stream, 1 << 16)):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream: io.BufferedReader) -> Iterator[dict]:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
            header = _header(stream)
            length = int(header[b"content-length"])
            row = {c: _text(header.get(name)) for c, name in HEADERS.items()}
            if self.wanted(row):
                yield row | self.block(stream, header, length)
            else:
                _skip(stream, length)

    def block(self, stream: io.BufferedReader, header: dict[bytes, bytes], length: int) -> dict:
        """Payload and its size: what follows the HTTP header, or the whole block of other records."""
        stated = None
        if header.get(b"content-type", b"").startswith(b"application/http"):
            seen: list[int] = []
            http = _header(stream, seen)
            length -= sum(seen)
            stated = http.get(b"content-length") if header[b"warc-type"] == b"revisit" else None
        size = int(stated) if stated else length
        if not self.payload or header[b"warc-type"] == b"revisit":
            _skip(stream, length)
            return {"payload_bytes": size, "payload": None}
        return {"payload_bytes": size, "payload": stream.read(length)}


def _header(stream: io.BufferedReader, seen: list[int] | None = None) -> dict[bytes, bytes]:
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
        if seen is not None:
            seen.append(len(line))
    if seen is not None:
        seen.append(len(line))
    return fields


def _text(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace").removeprefix("<").removesuffix(">")


def _skip(stream: io.BufferedReader, length: int) -> None:
    stream.seek(length, io.SEEK_CUR)


class WarcWriter(DataSourceArrowWriter):
    """Gzip members, one per record, in files of each task's own; a commit makes those of the winning tasks visible."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _files(self.path)
        system.create_dir(root, recursive=True)
        done, out = Written(), None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    done.names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{root}/_{done.names[-1]}", compression=None)
                out.write(gzip.compress(self.record(row), 6))
        if out:
            out.close()
        return done

    def record(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        stored = b"" if row["refers_to"] else payload
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
        head = {
            "WARC-Type": "revisit" if row["refers_to"] else "response",
            "WARC-Record-ID": f"<{row['record_id']}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(row["target_uri"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": row["payload_digest"],
        }
        if row["refers_to"]:
            head |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": REVISIT}
        head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(stored)}
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode("utf-8", "replace")
        return b"WARC/1.1\r\n" + lines + b"\r\n" + http + stored + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _files(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Leaves the hidden files of a failed write; readers pass over them."""


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives below ``path``; filters on header columns are applied before payloads are read."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages as archive records; of equal payloads, all but the one with the smallest id refer to that one.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: an empty payload).
    Payloads under ``least_bytes`` are always stored.  Rows that repeat the
    smallest id are stored too.  Only ids and digests are grouped and joined by
    digest, so a payload that many pages share is never gathered.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("bigint")}
    )
    long = full.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = long.join(first, "digest").where("page_id != first").distinct()
    return full.join(again, ["page_id", "digest"], "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.col("url").alias("target_uri"), "payload", F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_bytes",
        F.concat(F.lit("urn:page:"), F.col("first").cast("string")).alias("refers_to"),
    )


def archive(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as WARC files below ``path``."""
    pages.sparkSession.dataSource.register(WarcSource)
    with_revisits(pages).write.format("warc").mode("append").save(path)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list each page's record; digests of stored payloads are taken anew."""
    path = new_job_dir(spark, "warc")
    archive(table(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
