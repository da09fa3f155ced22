"""Web archives (WARC files) as a Spark data source, and pages archived without repeats.

``register(spark)`` makes the format ``warc`` known::

    spark.read.format("warc").load(path).where("record_type = 'response'")
    spark.read.format("warc").schema("record_id string, target_uri string").load(path)

A task reads one large file or several small ones.  Each record's headers are parsed
first: a record that the pushed filters refuse is skipped, and its payload is only
decoded if the schema has the column ``payload``.  Writers put the length of each
compressed record into its gzip header, which lets readers jump over the rest;
files without it, and uncompressed ones, are read as well.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealscope.llm.storage import read_table, stored
from dealscope.sources.tables import scratch_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "content_type string, payload_digest string, payload_bytes long, payload binary"
)
#: The header that each column holds.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "date": "warc-date", "refers_to": "warc-refers-to", "content_type": "content-type",
    "payload_digest": "warc-payload-digest", "payload_bytes": "x-payload-length",
}
END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    return fs.FileSystem.from_uri(path) if urlparse(path).scheme else (fs.LocalFileSystem(), path)


class Source:
    """Bytes of an open file that can be looked at before they are taken."""

    def __init__(self, file):
        self.file, self.held = file, b""

    def look(self, n: int) -> bytes:
        while len(self.held) < n and (more := self.file.read(max(n - len(self.held), 1 << 18))):
            self.held += more
        return self.held[:n]

    def take(self, n: int) -> bytes:
        out = self.look(n)
        self.held = self.held[len(out) :]
        return out

    def skip(self, n: int) -> None:
        if n > len(self.held):
            self.file.seek(n - len(self.held), 1)
        self.held = self.held[n:]


class Inflated:
    """One gzip member, inflated as far as it is asked for."""

    def __init__(self, source: Source):
        self.source, self.inflate, self.held = source, zlib.decompressobj(31), b""
        head = source.look(24)
        sized = head[3:4] == b"\x04" and head[12:14] == b"sl"
        self.left = struct.unpack("<I", head[16:20])[0] if sized else None

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        part = self.source.take(min(self.left or 1 << 16, 1 << 16))
        if not part:
            raise EOFError("a compressed record is cut off")
        self.held += self.inflate.decompress(part)
        if self.left is not None:
            self.left -= len(part)
        if self.inflate.eof:
            self.source.held = self.inflate.unused_data + self.source.held
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to the end of ``mark``."""
        while (at := self.held.find(mark)) < 0:
            if not self._more():
                raise ValueError("a record has no end of headers")
        out, self.held = self.held[: at + len(mark)], self.held[at + len(mark) :]
        return out

    def take(self, n: int) -> bytes:
        parts, size = [self.held], len(self.held)
        while size < n:
            self.held = b""
            if not self._more():
                raise EOFError("a record is cut off")
            parts.append(self.held)
            size += len(self.held)
        whole = b"".join(parts)
        self.held = whole[n:]
        return whole[:n]

    def close(self) -> None:
        """Go to the next member, without inflating the rest if its length is known."""
        if self.left is not None and not self.inflate.eof:
            self.source.skip(self.left)
            return
        while self._more():
            self.held = b""


class Plain:
    """One uncompressed record."""

    def __init__(self, source: Source):
        self.source, self.left = source, 0

    def until(self, mark: bytes) -> bytes:
        size = 1 << 12
        while (at := self.source.look(size).find(mark)) < 0:
            if len(self.source.held) < size:
                raise ValueError("a record has no end of headers")
            size *= 2
        out = self.source.take(at + len(mark))
        self.left = int(parsed(out).get("content-length", 0)) + len(END)
        return out

    def take(self, n: int) -> bytes:
        self.left -= n
        return self.source.take(n)

    def close(self) -> None:
        self.source.skip(self.left)


def parsed(head: bytes) -> dict[str, str]:
    """Header lines by their names in small letters, without the angle brackets of addresses."""
    lines = head.decode("utf-8", "replace").replace("\r\n ", " ").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip().removeprefix("<").removesuffix(">") for name, _, value in pairs}


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, path: str, split_bytes: int):
        self.schema, self.path, self.split_bytes = schema, path, split_bytes
        self.allowed: list[tuple[str, tuple[str, ...], bool]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of header columns with texts; Spark evaluates the rest."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) else None
            values = tuple(f.value) if isinstance(f, In) else (getattr(f, "value", ""),)
            if name in HEADERS and name != "payload_bytes" and all(isinstance(v, str) for v in values):
                self.allowed.append((name, values, isinstance(f, (StringStartsWith, IsNotNull))))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files in path order, small ones together up to ``split_bytes``."""
        system, path = file_system(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        infos = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        below = lambda x: x.path[len(path) :].split("/")
        infos = [x for x in infos if x.is_file and not any(p[:1] in ("_", ".") for p in below(x))]
        groups, size = [], self.split_bytes
        for info in sorted(infos, key=lambda x: x.path):
            if size + info.size > self.split_bytes:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(info.path)
            size += info.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        names, arrow = self.schema.names, to_arrow_schema(self.schema)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for record in self._records(Source(file), "payload" in names):
                    rows.append([record.get(n) for n in names])
                    size += 200 + len(record.get("payload") or b"")
                    if size > 8 << 20:
                        yield self._batch(rows, arrow)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows, arrow)

    @staticmethod
    def _batch(rows: list[list], arrow: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

    def _records(self, source: Source, with_payload: bool) -> Iterator[dict]:
        while start := source.look(2):
            member = Inflated(source) if start == b"\x1f\x8b" else Plain(source)
            headers = parsed(member.until(END))
            record = {column: headers.get(name) for column, name in HEADERS.items()}
            if record["payload_digest"]:
                record["payload_digest"] = record["payload_digest"].removeprefix("sha1:")
            if record["payload_bytes"]:
                record["payload_bytes"] = int(record["payload_bytes"])
            if all(self._fits(record[name], values, prefix) for name, values, prefix in self.allowed):
                if with_payload and record["record_type"] != "revisit":
                    self._add_payload(record, member.take(int(headers.get("content-length", 0))))
                yield record
            member.close()

    @staticmethod
    def _fits(value: str | None, values: tuple[str, ...], prefix: bool) -> bool:
        return value is not None and (value.startswith(values) if prefix else value in values)

    @staticmethod
    def _add_payload(record: dict, block: bytes) -> None:
        if (record["content_type"] or "").startswith("application/http"):
            block = block.partition(END)[2]
        digest = record["payload_digest"]
        if digest and len(digest) == 32 and payload_digest(block) != digest.upper():
            raise ValueError(f"the payload of {record['record_id']} doesn't have its digest")
        record |= {"payload": block, "payload_bytes": len(block)}


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows as records; tasks write aside, and the files appear when all have ended."""

    def __init__(self, schema: StructType, path: str, file_bytes: int):
        self.names, self.path, self.file_bytes = schema.names, path.rstrip("/"), file_bytes
        self.aside = f"_writing-{uuid.uuid4().hex}"
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = file_system(self.path)
        system.create_dir(f"{path}/{self.aside}", recursive=True)
        names, file, size = [], None, 0
        try:
            for batch in iterator:
                for row in zip(*batch.columns):
                    if file is None or size > self.file_bytes:
                        if file:
                            file.close()
                        names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                        file, size = system.open_output_stream(f"{path}/{self.aside}/{names[-1]}", compression=None), 0
                    record = compressed(self._record({n: v.as_py() for n, v in zip(self.names, row)}))
                    file.write(record)
                    size += len(record)
        finally:
            if file:
                file.close()
        return Written(names)

    def _record(self, row: dict) -> bytes:
        """A record with its payload, or without it if it revisits another."""
        payload, kind = row.get("payload") or b"", row.get("record_type") or "response"
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        lines = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<{row.get('record_id') or uuid.uuid4().urn}>",
            "WARC-Date": row.get("date") or self.date,
            "WARC-Target-URI": row.get("target_uri"),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "X-Payload-Length": len(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        if kind == "revisit":
            lines["WARC-Refers-To"] = f"<{row['refers_to']}>"
            lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        else:
            block += payload
        lines["Content-Length"] = len(block)
        one_line = lambda value: " ".join(str(value).split())
        head = "".join(f"{name}: {one_line(value)}\r\n" for name, value in lines.items() if value is not None)
        return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END

    def commit(self, messages: list[Written | None]) -> None:
        system, path = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{path}/{self.aside}/{name}", f"{path}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the folder that this writer made for unfinished files."""
        system, path = file_system(self.path)
        if system.get_file_info(f"{path}/{self.aside}").type != fs.FileType.NotFound:
            system.delete_dir(f"{path}/{self.aside}")


def compressed(record: bytes) -> bytes:
    """A gzip member whose extra field "sl" has its own length and that of ``record``."""
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(body) + 32, len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class WarcDataSource(DataSource):
    """Options: ``split_bytes`` of small files for a task, ``file_bytes`` after which a writer starts a new file."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"], int(self.options.get("split_bytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode append")
        return WarcWriter(schema, self.options["path"], int(self.options.get("file_bytes", 1 << 30)))


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let its reader take filters over."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Store ``pages`` (page_id, url, html) under ``path``, equal payloads of ``least_bytes`` or more once.

    Of pages with equal payloads the one with the least page_id is the response that
    the others revisit.  A NULL html is an empty payload.  Rows that repeat a page_id
    with an equal payload are all responses or all revisits, as are pages without a
    page_id, which are responses.
    """
    register(pages.sparkSession)
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    keys = pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
    keys = stored(keys.where(F.col("size") >= least_bytes).drop("size"), "payloads")
    first = stored(keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "first")
    revisits = stored(keys.join(first, "digest").where("page_id > first").select("page_id", "first").distinct(), "revisits")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    pages.join(revisits, "page_id", "left").select(
        urn("page_id").alias("record_id"), F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"), urn("first").alias("refers_to"), "payload",
    ).write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages that ``write_archive`` stored: their payloads' sizes and digests, and what they refer to.

    Payloads are decoded and held against their digests.
    """
    register(spark)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1)
    number = lambda c: F.when(page(c) != "", page(c)).cast("long")
    return spark.read.format("warc").load(path).select(
        number("record_id").alias("page_id"), F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", number("refers_to").alias("refers_to"), "target_uri",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, and list the archive's records."""
    path = scratch_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path)
