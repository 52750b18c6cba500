"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one partition for each archive (.warc or .warc.gz), filters records by their
headers before it touches payloads, and decodes payloads only if the schema asks for them:
others are skipped in the file. ``df.write.format("warc")`` writes archives, a payload that
another record has as a revisit record without it. Paths are of any store that pyarrow
opens (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from rigflow.llm.tables import attach, written
from rigflow.session import work_dir
from rigflow.sources.tables import read_table

COLUMNS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes bigint, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "payload_bytes": "x-payload-length"}
ARCHIVE_BYTES = 256 << 20  # a task starts a new archive beyond this
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """A value that fits in a header line: percent signs, line breaks and outer spaces are escaped."""
    text = "".join(f"%{ord(c):02X}" if c in "%\r\n" else c for c in value)
    return "".join(f"%{ord(c):02X}" if c.isspace() and i in (0, len(text) - 1) else c for i, c in enumerate(text))


def _unline(value: str) -> str:
    parts = value.split("%")
    return parts[0] + "".join(chr(int(p[:2], 16)) + p[2:] for p in parts[1:])


def format_record(row: Row) -> bytes:
    """One WARC record. A response has its payload gzip-encoded in an HTTP message, a revisit only the message's head."""
    payload = bytes(row.payload or b"")
    revisit = row.record_type == "revisit"
    body = b"" if revisit else gzip.compress(payload, 1, mtime=0)
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n\r\n" + body
    head = [("WARC-Type", row.record_type), ("WARC-Record-ID", f"<{_line(row.record_id)}>"),
            ("WARC-Date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))]
    if row.target_uri is not None:
        head.append(("WARC-Target-URI", _line(row.target_uri)))
    if revisit:
        head += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{_line(row.refers_to)}>")]
    head += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("X-Payload-Length", str(len(payload))),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(message)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + message + b"\r\n\r\n"


def read_header(file: io.BufferedReader) -> dict[str, str] | None:
    """Header of the next record, its names in lower case; None at the end."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    header = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        header[name.strip().lower()] = value.strip()
    return header


def _field(header: dict[str, str], column: str):
    value = header.get(HEADERS[column])
    if value is None or column == "record_type":
        return value
    if column == "payload_bytes":
        return int(value)
    if column == "payload_digest":
        return value.removeprefix("sha1:")
    value = value.removeprefix("<").removesuffix(">")
    return _unline(value) if HEADERS["payload_bytes"] in header else value  # others' archives don't escape values


def _joined_chunks(body: bytes) -> bytes:
    """Body of a chunked message; one that isn't in chunks, though its head says so, as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return b"".join(parts) + body[at:]
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts) + body[at:]


def message_payload(message: bytes) -> bytes:
    """Body of an HTTP message without its transfer and content encoding (chunked, gzip, deflate)."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip().lower() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding") == b"chunked":
        body = _joined_chunks(body)
    coding = fields.get(b"content-encoding")
    if coding in (b"gzip", b"x-gzip") and body[:2] == b"\x1f\x8b":
        return gzip.decompress(body)
    if coding == b"deflate" and body:
        return zlib.decompress(body, zlib.MAX_WBITS if body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0 else -zlib.MAX_WBITS)
    return body


def record_payload(header: dict[str, str], block: bytes) -> bytes:
    """Payload of a record: the body of an HTTP message, the whole block of any other content."""
    kind = header.get("content-type", "").partition(";")[0].strip().lower()
    return message_payload(block) if kind == "application/http" else block


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, measured: bool = False):
        self.path, self.columns = path, schema.names
        self.measured = {"payload_bytes", "payload_digest"} if measured else set()
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS and column not in self.measured:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
        return [InputPartition(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.value) as stored, io.BufferedReader(
                gzip.GzipFile(fileobj=stored) if partition.value.endswith(".gz") else stored, 1 << 20) as file:
            while (header := read_header(file)) is not None:
                length = int(header["content-length"])
                if any(_field(header, column) not in values for column, values in self.wanted.items()):
                    file.seek(length, io.SEEK_CUR)
                    continue
                known = {"payload": None}
                if ("payload" in self.columns or self.measured) and header["warc-type"] != "revisit":
                    block = file.read(length)
                    if len(block) < length:
                        raise ValueError(f"{partition.value} ends within a record")
                    payload = known["payload"] = record_payload(header, block)
                    if self.measured:
                        known |= {"payload_bytes": len(payload), "payload_digest": payload_digest(payload)}
                else:
                    file.seek(length, io.SEEK_CUR)
                yield tuple(known[c] if c in known else _field(header, c) for c in self.columns)


class Archives(WriterCommitMessage):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcWriter(DataSourceWriter):
    """Each task writes archives under names of its own; those of failed tasks are never listed
    in the folder, as archives get their final name when the job commits."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        paths, file, size = [], None, 0
        for row in iterator:
            if file is None or size > ARCHIVE_BYTES:
                if file:
                    file.close()
                paths.append(f"{folder}/{uuid.uuid4().hex}.part")
                file, size = store.open_output_stream(paths[-1]), 0
            record = format_record(row)
            file.write(record)
            size += len(record)
        if file:
            file.close()
        return Archives(paths)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.move(path, path.removesuffix(".part") + ".warc")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, self.options.get("measured", "").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, columns: str = COLUMNS, measured: bool = False) -> DataFrame:
    """Records of all archives under ``path``. Leave ``payload`` out of ``columns`` to skip payloads.

    With ``measured``, length and digest are those of the stored payload, which is then read in any
    case; only revisits, which have none, keep what their header says.

    Turns on Spark's filter pushdown for Python data sources, which it has off by default.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).option("measured", measured).load(path)


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """A record for each page. Of equal payloads that of the largest page id is a response; the others revisit it.

    A null payload is empty. Rows that share the largest id are all responses.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("target_uri"), payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    last = written(rows.groupBy("digest").agg(F.max("page").alias("last"), F.count("*").alias("n")), "warc")
    revisit = ~F.col("page").eqNullSafe(F.col("last"))
    identifier = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    attach(rows, last, "digest", "n", "page").select(
        identifier(F.col("page")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(revisit, identifier(F.col("last"))).alias("refers_to"), F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("bigint").alias("payload_bytes"), "payload").write.format("warc").mode("append").save(path)


def store_uri(path: str) -> str:
    """A path as pyarrow takes it: with its scheme, ``file`` if it has none."""
    scheme, found, rest = path.partition(":/")
    return path if found and rest.startswith("/") else f"{scheme if found else 'file'}:///{(rest if found else path).lstrip('/')}"


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives of all pages, read back: each record's kind, payload digest and what it refers to."""
    path = store_uri(work_dir(spark, "archives"))
    write_warc(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), path)
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) AS bigint)")
    return read_warc(spark, path, COLUMNS.removesuffix(", payload binary"), measured=True).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
