"""Web archive (WARC) files as a Spark data source, and archives without
repeated payloads.

The source plans one partition per archive file. It parses a record's headers
first and tests the filters that Spark pushes down; the content of a record
that fails them, or whose payload isn't asked for, is skipped unread. Files
are reached through Arrow's file systems, so archives can be on any storage
that Arrow knows.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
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
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_LIST = "_files"
_DATE = "WARC-Date: 1970-01-01T00:00:00Z\r\n"
_SAME_PAYLOAD = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
# Payloads of equal content are spread over so many keys when joined.
SALTS = 32
COMPRESSION = 4


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def _record(row: dict) -> tuple[bytes, bytes]:
    """Headers and content of one record. A revisit has the original's length
    in its HTTP headers, but no payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n"
    content = http.encode() + (payload if row["record_type"] != "revisit" else b"")
    head = "WARC/1.1\r\n" + _DATE
    for column, header in _HEADERS.items():
        if row[column] is not None:
            value = row[column].replace("\r", "%0D").replace("\n", "%0A")
            head += f"{header}: {value}\r\n"
    head += _SAME_PAYLOAD * (row["record_type"] == "revisit")
    head += f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(content)}\r\n\r\n"
    return head.encode(), content


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _WarcWriter(DataSourceArrowWriter):
    """Each task writes a file of its own. The list of files is written last,
    so files of failed attempts are never read."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        name, stream = f"{uuid.uuid4().hex}.warc.gz", None
        storage, folder = _open(self.path)
        for batch in iterator:
            for row in batch.to_pylist():
                if stream is None:
                    storage.create_dir(folder, recursive=True)
                    stream = storage.open_output_stream(
                        f"{folder}/{name}", compression=None, buffer_size=1 << 20
                    )
                head, content = _record(row)
                # A member for each record, as archives usually have it.
                stream.write(gzip.compress(head + content + b"\r\n\r\n", COMPRESSION))
        if stream is None:
            return _Written([])
        stream.close()
        return _Written([name])

    def commit(self, messages: list[_Written | None]) -> None:
        storage, folder = _open(self.path)
        storage.create_dir(folder, recursive=True)
        # A list of its own for each write, so that none hides an earlier one's files.
        with storage.open_output_stream(f"{folder}/{_LIST}-{uuid.uuid4().hex}") as stream:
            stream.write("\n".join(name for m in messages if m for name in m.files).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        storage, folder = _open(self.path)
        for name in [name for m in messages if m for name in m.files]:
            storage.delete_file(f"{folder}/{name}")


@dataclass
class _ArchiveFile(InputPartition):
    path: str


class _WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool) -> None:
        self.path, self.with_payload = path.rstrip("/"), with_payload
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Keep what headers can decide; Spark tests the rest."""
        for test in filters:
            column = ".".join(getattr(test, "attribute", ()))
            if column in _HEADERS and isinstance(test, EqualTo):
                self.tests.append((column, "in", (test.value,)))
            elif column in _HEADERS and isinstance(test, In):
                self.tests.append((column, "in", tuple(test.value)))
            elif column in _HEADERS and isinstance(test, StringStartsWith):
                self.tests.append((column, "starts", (test.value,)))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        storage, path = _open(self.path)
        if storage.get_file_info(path).type == fs.FileType.File:
            return [_ArchiveFile(self.path)]
        found = [f.base_name for f in storage.get_file_info(fs.FileSelector(path))]
        names = [name for name in found if name.endswith((".warc", ".warc.gz"))]
        if lists := [name for name in found if name.startswith(_LIST)]:
            names = []
            for name in lists:
                with storage.open_input_stream(f"{path}/{name}") as stream:
                    names += stream.read().decode().split()
        return [_ArchiveFile(f"{self.path}/{name}") for name in sorted(names)]

    def read(self, partition: _ArchiveFile) -> Iterator[tuple]:
        if partition is None:
            return
        storage, path = _open(partition.path)
        with storage.open_input_file(path) as file:
            stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 20)
            while headers := _read_headers(stream):
                length = int(headers.get("content-length", 0))
                row = {column: headers.get(header.lower()) for column, header in _HEADERS.items()}
                if not self._wanted(row):
                    stream.seek(length, 1)
                    continue
                size, payload = length, None
                if headers.get("content-type", "").startswith("application/http"):
                    before = stream.tell()
                    http = _read_headers(stream)
                    length -= stream.tell() - before
                    stated = http.get("content-length", "")
                    # Servers send odd values such as "4, 4"; the record's own length holds then.
                    size = int(stated) if stated.isascii() and stated.isdigit() else length
                if self.with_payload and row["record_type"] != "revisit":
                    payload = stream.read(length)
                else:
                    stream.seek(length, 1)
                yield (*row.values(), size, payload)

    def _wanted(self, row: dict) -> bool:
        for column, how, values in self.tests:
            value = row[column]
            if value is None or not (value in values if how == "in" else value.startswith(values[0])):
                return False
        return True


def _read_headers(stream) -> dict[str, str]:
    """The next block of headers, its first line under an empty name; names in
    lower case. Empty at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    headers = {"": line.decode("utf-8", "replace").strip()} if line else {}
    while line and (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``, a file or a folder. With the
    option ``payload`` set to ``false``, payloads are skipped and NULL."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives in ``path``, with filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(path)


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_repeat_bytes: int = 100,
) -> None:
    """Write one record per page into new archives in ``path``.

    Of pages with equal payloads of at least ``min_repeat_bytes`` bytes the one
    with the smallest id is a response and the others are revisits, which
    refer to it and carry no payload. Shorter payloads are always responses.
    Record ids are ``urn:page:`` and the page's id.

    A NULL payload is empty. A NULL URL leaves its header out. Pages without
    an id have the record id ``urn:page:`` and are always responses. An empty
    table gives a folder without archives.
    """
    digest = F.sha2(F.col("payload"), 256)
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("target_uri"),
        F.coalesce(F.col(payload_column).cast("string").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": digest, "payload_length": F.octet_length("payload").cast("long")})
    repeated = (
        rows.where((F.col("payload_length") >= min_repeat_bytes) & F.col("id").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    urn = F.lit("urn:page:")
    records = salted.join(repeated, ["digest", "salt"], "left").select(
        F.concat(urn, F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, F.concat(urn, F.col("first").cast("string"))).alias("refers_to"),
        "payload_length",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)
