"""WARC archives as a Spark data source.

``write_warc`` stores one record per row, ``read_warc`` returns records as rows. Files
are gzip archives with a member for each record. A member's extra field ``sl`` gives
its compressed size, so a reader that has seen a record's headers can jump to the next
one without inflating the payload. Archives without that field are read as well, by
inflating every record.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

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
from pyspark.sql.types import StructType

#: A reader gets one task for each file, so the writer starts a new file at this size.
FILE_BYTES = 256 << 20
_CHUNK = 1 << 13
_EXTRA = struct.Struct("<2sHII")
_ROWS_AT_ONCE = 64

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_bytes bigint, "
    "payload_digest string, refers_to string, payload string"
)
#: Columns that stand in a record's headers, and the header of each.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}


def with_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload_sha1`` (binary) and ``first_key``, the record that holds the payload.

    Among rows with equal payloads of at least ``min_bytes`` the largest key holds
    it (``first_key`` is null there) and the others refer to it. A null payload
    counts as empty. Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    digested = pages.drop("first_key").withColumn("payload_sha1", F.unhex(F.sha1(body)))
    holders = (
        digested.where(F.octet_length(body) >= min_bytes)
        .groupBy("payload_sha1")
        .agg(F.max(key).alias("first_key"))
    )
    found = digested.join(holders, "payload_sha1", "left")
    return found.withColumn("first_key", F.when(F.col("first_key") != F.col(key), F.col("first_key")))


def write_warc(records: DataFrame, path: str) -> None:
    """Append one record per row to the archives in the folder ``path``.

    Takes columns ``record_id``, ``target_uri``, ``payload`` (text), ``payload_sha1``
    (binary) and ``refers_to``. Rows with ``refers_to`` become revisit records
    without the payload, the others response records. The folder must be on
    storage that all executors share. Files appear when all tasks have succeeded.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select("record_id", "target_uri", "payload", "payload_sha1", "refers_to").write.format("warc").mode(
        "append"
    ).save(path)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records in the archives of the folder ``path``, as ``columns`` of ``RECORD_SCHEMA``.

    Leave out ``payload`` to skip all payloads. Filters on record type and other
    header columns are applied before a payload is decoded; for this the session's
    filter pushdown for Python data sources is switched on.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    every = StructType.fromDDL(RECORD_SCHEMA)
    schema = every if columns is None else StructType([every[c] for c in columns])
    return spark.read.format("warc").schema(schema).load(path)


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class WarcDataSource(DataSource):
    """Spark's entry to the reader and the writer; option ``path`` names the folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be appended to")
        return WarcWriter(self.options["path"])


@dataclass
class Written(WriterCommitMessage):
    """The files that one task wrote."""

    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    """Writes to a staging folder of its own and moves the files when the job commits."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        storage, folder = _storage(self.path)
        storage.create_dir(f"{folder}/{self.staging}")
        done, out, size = Written(), None, 0
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                for row in batch.slice(at, _ROWS_AT_ONCE).to_pylist():
                    if out is None:
                        done.names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                        out, size = storage.open_output_stream(f"{folder}/{self.staging}/{done.names[-1]}", compression=None), 0
                    member = _member(_record(row, date))
                    out.write(member)
                    size += len(member)
                    if size >= FILE_BYTES:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        return done

    def commit(self, messages: list[Written | None]) -> None:
        storage, folder = _storage(self.path)
        storage.create_dir(f"{folder}/{self.staging}")
        for message in messages:
            for name in message.names if message else ():
                storage.move(f"{folder}/{self.staging}/{name}", f"{folder}/{name}")
        storage.delete_dir(f"{folder}/{self.staging}")

    def abort(self, messages: list[Written | None]) -> None:
        storage, folder = _storage(self.path)
        if storage.get_file_info(f"{folder}/{self.staging}").type == fs.FileType.Directory:
            storage.delete_dir(f"{folder}/{self.staging}")


def _record(row: dict, date: str) -> bytes:
    """A WARC record whose block is an HTTP response; a revisit's block ends after the HTTP headers."""
    payload = (row["payload"] or "").encode()
    revisit = row["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    values = {
        "record_type": "revisit" if revisit else "response",
        "record_id": f"<{row['record_id']}>",
        "target_uri": row["target_uri"],
        "payload_digest": "sha1:" + b32encode(row["payload_sha1"]).decode(),
        "refers_to": f"<{row['refers_to']}>" if revisit else None,
    }
    lines = ["WARC/1.1", f"WARC-Date: {date}"]
    lines += [f"{HEADERS[k]}: {' '.join(v.split())}" for k, v in values.items() if v is not None]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member whose extra field holds the size of its compressed data and of the record."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", _EXTRA.size)
    size = len(record) & 0xFFFFFFFF
    return head + _EXTRA.pack(b"sl", 8, len(data), size) + data + struct.pack("<II", zlib.crc32(record), size)


@dataclass
class Archive(InputPartition):
    """One file to read."""

    name: str


class WarcReader(DataSourceReader):
    """Reads one file per task; decides by the headers whether a payload is needed."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path.rstrip("/"), columns
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters on header columns; Spark applies the others."""
        for f in filters:
            name = f.attribute[0]
            if name not in HEADERS or len(f.attribute) > 1:
                yield f
            elif isinstance(f, EqualTo):
                self.tests.append((name, "in", (f.value,)))
            elif isinstance(f, In):
                self.tests.append((name, "in", tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.tests.append((name, "starts", (f.value,)))
            elif isinstance(f, IsNotNull):
                self.tests.append((name, "held", ()))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        storage, folder = _storage(self.path)
        found = storage.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        names = sorted(f.base_name for f in found if f.is_file and f.base_name.endswith((".warc.gz", ".warc")))
        return [Archive(name) for name in names if not name.startswith(("_", "."))]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:
            return
        storage, folder = _storage(self.path)
        with storage.open_input_file(f"{folder}/{partition.name}") as file:
            for record in _records(file):
                values = _header_values(record.headers)
                if self._wanted(values):
                    if {"payload", "payload_bytes"} & set(self.columns):
                        _add_payload(values, record, "payload" in self.columns)
                    yield tuple(values.get(c) for c in self.columns)

    def _wanted(self, values: dict) -> bool:
        for name, test, given in self.tests:
            value = values.get(name)
            if value is None or (test == "in" and value not in given) or (test == "starts" and not value.startswith(given)):
                return False
        return True


def _header_values(headers: dict[str, str]) -> dict:
    values = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
    for name in ("record_id", "refers_to"):
        values[name] = values[name] and values[name].strip("<>")
    values["payload_digest"] = values["payload_digest"] and values["payload_digest"].removeprefix("sha1:")
    return values


def _add_payload(values: dict, record: _Record, decode: bool) -> None:
    """The payload's size from the HTTP headers, and its text if asked for."""
    http = record.block.until(b"\r\n\r\n")
    sizes = [line.split(b":", 1)[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    values["payload_bytes"] = int(sizes[0]) if sizes else None
    if decode and values["record_type"] != "revisit":
        values["payload"] = record.block.take(int(record.headers["content-length"]) - len(http)).decode("utf-8", "replace")


class _Record:
    """A record's headers; its block is inflated only as far as it is asked for."""

    def __init__(self, source: _Bytes):
        head = source.until(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        pairs = (line.split(":", 1) for line in lines[1:] if ":" in line)
        self.headers = {k.strip().lower(): v.strip() for k, v in pairs}
        self.block = source
        self.size = len(head) + int(self.headers.get("content-length", 0)) + len(b"\r\n\r\n")


class _Bytes:
    """Buffered bytes of a record, from ``more()``, which returns nothing at the end."""

    def __init__(self, more):
        self._more, self._held = more, b""

    def until(self, mark: bytes) -> bytes:
        at = self._held.find(mark)
        while at < 0:
            new = self._more()
            if not new:
                found, self._held = self._held, b""
                return found
            self._held += new
            at = self._held.find(mark)
        found, self._held = self._held[: at + len(mark)], self._held[at + len(mark) :]
        return found

    def take(self, size: int) -> bytes:
        parts = [self._held]
        have = len(self._held)
        while have < size and (new := self._more()):
            parts.append(new)
            have += len(new)
        whole = b"".join(parts)
        self._held = whole[size:]
        return whole[:size]


def _records(file: pa.NativeFile) -> Iterator[_Record]:
    """The records of an archive in order; plain files are told by their first bytes."""
    size = file.size()
    plain = file.read(2) != b"\x1f\x8b"
    at = 0
    while at < size:
        file.seek(at)
        if plain:
            record = _Record(_Bytes(lambda: file.read(_CHUNK)))
            yield record
            at += record.size
            continue
        head = file.read(12 + _EXTRA.size)
        known = len(head) == 12 + _EXTRA.size and head[3] == 4 and head[12:14] == b"sl"
        unpack = zlib.decompressobj(-15 if known else 31)
        if not known:
            file.seek(at)

        def more(unpack=unpack) -> bytes:
            while not unpack.eof:
                new = unpack.decompress(unpack.unconsumed_tail or file.read(_CHUNK), 4 * _CHUNK)
                if new or not (unpack.unconsumed_tail or file.tell() < size):
                    return new
            return b""

        yield _Record(_Bytes(more))
        if known:
            at += len(head) + _EXTRA.unpack(head[12:])[2] + 8
        else:
            while more():
                pass
            at = file.tell() - len(unpack.unused_data)
