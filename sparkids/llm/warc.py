"""WARC archives as a Spark data source, and archiving without double payloads.

``register_warc(spark)`` adds the format ``warc`` for reading and writing.
Reading plans partitions of whole files by size. In each record only the headers
are read at first; predicates on the record type and other header columns are
decided on them, and the payload of a record that fails them, or of any record
when the schema has no ``payload`` column, is neither read nor decompressed.

Archives are compressed record by record. The writer stores each compressed
length in an extra field of the gzip header, which other readers ignore and this
one uses to jump to the next record; without it, and in plain archives, records
are skipped by reading on.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull,
    StringStartsWith, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, type string, uri string, date string, digest string, "
    "refers_to string, payload_bytes long, payload binary"
)
_HEADERS = {
    "record_id": b"WARC-Record-ID", "type": b"WARC-Type", "uri": b"WARC-Target-URI", "date": b"WARC-Date",
    "digest": b"WARC-Payload-Digest", "refers_to": b"WARC-Refers-To",
}
_PIECE = 1 << 16
_HEAD_BYTES = 2048
_REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcSource(DataSource):
    """Options: ``path`` (a file or folder, any file system that Arrow reads)
    and ``partition_bytes`` (files are grouped up to this size, 32 MB)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names, int(self.options.get("partition_bytes", 32 << 20)))

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are never overwritten: use mode append and a new folder")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], partition_bytes: int) -> None:
        self.path, self.columns, self.partition_bytes = path, columns, partition_bytes
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | IsNull | IsNotNull | StringStartsWith) and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(path)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        groups: list[list[str]] = []
        room = 0
        for file in sorted(files, key=lambda x: x.path):
            if file.is_file and re.search(r"\.warc(\.gz)?$", file.path):
                if not groups or file.size > room:
                    groups.append([])
                    room = self.partition_bytes
                groups[-1].append(file.path)
                room -= file.size
        return [InputPartition(g) for g in groups] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, _ = fs.FileSystem.from_uri(self.path)
        for file in partition.value:
            with system.open_input_file(file) as stream:
                for record in read_records(stream, self._wanted, "payload" in self.columns):
                    yield tuple(record.get(c) for c in self.columns)

    def _wanted(self, record: dict) -> bool:
        return all(_holds(f, record.get(f.attribute[0])) for f in self.filters)


def _holds(f: Filter, value: str | None) -> bool:
    if isinstance(f, IsNull | IsNotNull):
        return (value is None) == isinstance(f, IsNull)
    if value is None:
        return False
    if isinstance(f, StringStartsWith):
        return value.startswith(f.value)
    return value in f.value if isinstance(f, In) else value == f.value


class _Plain:
    """The rest of a plain file, read in order."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.held = stream, b""

    def more(self) -> bytes:
        return self.stream.read(_PIECE)


class _Member(_Plain):
    """One gzip member at the stream's position."""

    def __init__(self, stream: BinaryIO, start: int, head: bytes) -> None:
        super().__init__(stream)
        self.inflate = zlib.decompressobj(31)
        self.start, self.first = start, head
        self.length = struct.unpack("<Q", head[16:24])[0] if head[3] == 4 and head[12:16] == b"WL\x08\x00" else None

    def more(self) -> bytes:
        while not self.inflate.eof:
            data = self.inflate.unconsumed_tail or self.first or self.stream.read(_PIECE)
            self.first = b""
            if not data:
                raise EOFError("the archive ends inside a record")
            if out := self.inflate.decompress(data, _PIECE):
                return out
        return b""

    def close(self) -> None:
        """Go to the start of the next member."""
        if self.length is None:
            while self.more():
                pass
            self.stream.seek(self.stream.tell() - len(self.inflate.unused_data))
        else:
            self.stream.seek(self.start + self.length)


def _line_end(source: _Plain, mark: bytes) -> bytes:
    """All up to and with ``mark``; the rest stays held. Empty at the end."""
    while mark not in source.held:
        if not (more := source.more()):
            return b""
        source.held += more
    part, _, source.held = source.held.partition(mark)
    return part + mark


def _take(source: _Plain, size: int, keep: bool) -> bytes:
    parts, left = [], size
    while left:
        data, source.held = source.held or source.more(), b""
        if not data:
            raise EOFError("the archive ends inside a record")
        source.held, data = data[left:], data[:left]
        left -= len(data)
        if keep:
            parts.append(data)
    return b"".join(parts)


def _fields(head: bytes) -> dict[bytes, bytes]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def read_records(stream: BinaryIO, wanted=lambda record: True, payloads: bool = True) -> Iterator[dict]:
    """Records of an open archive, as dicts of the source's columns."""
    plain = None
    while True:
        if plain is None:
            start = stream.tell()
            head = stream.read(_HEAD_BYTES)
            if not head:
                return
            if head[:2] == b"\x1f\x8b":
                source = _Member(stream, start, head)
            else:
                source = plain = _Plain(stream)
                plain.held = head
        while (head := _line_end(source, b"\r\n\r\n")) and not head.strip():
            pass  # the empty lines after the last record
        if not head and plain is not None:
            return
        found = _fields(head)
        record = {c: _text(found.get(h.lower())) for c, h in _HEADERS.items()}
        left = int(found.get(b"content-length", 0))
        if wanted(record):
            http = b""
            if found.get(b"content-type", b"").startswith(b"application/http"):
                http = _line_end(source, b"\r\n\r\n")
                left -= len(http)
            record["payload_bytes"] = int(_fields(http).get(b"content-length", left))
            keep = payloads and record["type"] != "revisit"
            if keep or plain is not None:
                data = _take(source, left, keep)
                record["payload"] = data if keep else None
            yield record
        elif plain is not None:
            _take(source, left, False)
        if plain is None:
            source.close()


def _text(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


class WarcWriter(DataSourceWriter):
    """One archive per task, renamed to its final name when all have ended."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path, recursive=True)
        message = WriterCommitMessage()
        message.file = f"{path}/{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(message.file + ".part", compression=None) as out:
            for row in iterator:
                out.write(_member(_record(row.asDict())))
        return message

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            system.move(m.file + ".part", m.file)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            system.delete_file(m.file + ".part")


def _record(row: dict) -> bytes:
    payload = bytes(row.get("payload") or b"")
    size = row.get("payload_bytes")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % (len(payload) if size is None else size)
    if row.get("type") == "revisit":
        payload = b""
    head = [b"WARC/1.1"]
    for column, name in _HEADERS.items():
        if (value := row.get(column)) is not None:
            head.append(name + b": " + re.sub(rb"[\r\n]+", b" ", str(value).encode()))
    if row.get("type") == "revisit":
        head.append(b"WARC-Profile: " + _REVISIT_PROFILE)
    head += [b"Content-Type: application/http;msgtype=response", b"Content-Length: %d" % (len(http) + len(payload)), b"", b""]
    return b"\r\n".join(head) + http + payload + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = deflate.compress(record) + deflate.flush()
    length = 24 + len(data) + 8
    head = b"\x1f\x8b\x08\x04" + b"\0" * 5 + b"\xff" + struct.pack("<H", 12) + b"WL" + struct.pack("<HQ", 8, length)
    return head + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def register_warc(spark: SparkSession) -> None:
    """Add the format and let Spark offer predicates to Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, shared_bytes: int = 1000, id: str = "page_id", uri: str = "url", payload: str = "html") -> None:
    """Write one record per page to WARC archives in the new folder ``path``.

    Of pages with equal payloads of at least ``shared_bytes`` bytes, the one with
    the largest id keeps the payload; the others become revisit records that
    refer to it. Rows that share this largest id all keep theirs. A null payload
    is empty; a null id counts as smaller than any other, and null addresses are
    left out of the record.
    """
    body = F.coalesce(F.encode(payload, "utf-8"), F.lit(b""))
    rows = pages.select(F.col(id).alias("id"), F.col(uri).cast("string").alias("uri"), body.alias("payload"))
    rows = rows.withColumns({"sha": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long")})
    shared = rows.where(F.col("payload_bytes") >= shared_bytes).groupBy("sha").agg(F.max("id").alias("kept"), F.count("*").alias("copies"))
    rows = rows.join(shared.where("copies > 1").select("sha", "kept"), "sha", "left")
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    records = rows.select(
        _urn("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("type"),
        "uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha1:"), "sha").alias("digest"),
        F.when(revisit, _urn("kept")).alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def _urn(column: str) -> F.Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of the archives in ``path``; leave columns out of ``columns`` to
    spare reading them."""
    register_warc(spark)
    return spark.read.format("warc").schema(columns).load(path)


def archived_pages(records: DataFrame) -> DataFrame:
    """One row per record: page id, size and SHA-1 of the full payload, record
    type and the page a revisit refers to. Sizes and digests of stored payloads
    are taken from the payload itself."""
    stored, page = F.col("type") != "revisit", lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring("digest", 6, 40)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
