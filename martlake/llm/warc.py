"""Web archives (WARC files) as a Spark data source: ``spark.read.format("warc")``.

Reading goes from the outside in.  A record's WARC headers are unpacked first; if
they fail a pushed-down filter, or if the query wants no payload, the rest of the
record is never decoded.  Records are gzip members of their own, and files written
here note each member's size in its gzip header, so such a record is skipped with
one seek.  Files from elsewhere, compressed or not, are read too.

Each file is one unit of work and small files share a task, so write archives of
some hundred MB for parallel reads.  Paths may be anything that pyarrow's file
systems open: shared folders, HDFS or object stores.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from martlake.llm.storage import large_rows
from martlake.session import new_run_dir
from martlake.sources.tables import read_source

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, headers map<string,string>, payload binary")
#: Columns read from WARC headers, which filters are pushed down to.
HEADER_COLUMNS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
                  "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIXES = (".warc", ".warc.gz")

FILE_BYTES = 1 << 30  # an archive file is closed beyond this size
TASK_BYTES = 128 << 20  # small files are read together up to this size
BATCH_BYTES = 8 << 20
READ_BYTES = 1 << 16
_END = b"\r\n\r\n"


# ------------------------------------------------------------------ record format
def _header_value(value: str) -> str:
    """``value`` on one line: control characters are percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def _headers(first: str, fields: dict[str, str | None]) -> bytes:
    lines = [first, *[f"{name}: {_header_value(value)}" for name, value in fields.items() if value is not None]]
    return "\r\n".join(lines).encode() + _END


def gzip_member(content: bytes, level: int) -> bytes:
    """``content`` as a gzip member whose header holds its packed and unpacked sizes (field ``sl``)."""
    pack = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = pack.compress(content) + pack.flush()
    size = 24 + len(body) + 8
    sizes = b"sl" + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(content) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(sizes)) + sizes + body
            + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF))


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def web_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A web page's record: a response, or a revisit of the record ``refers_to``, which leaves the payload out."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if refers_to else http + payload
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id or f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": payload_digest(payload),
        "WARC-Refers-To": refers_to, "WARC-Profile": REVISIT_PROFILE if refers_to else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}) + block + _END


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; folded lines continue the one before."""
    text = head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


class _Record:
    """The bytes of one record, unpacked as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.held, self.taken, self.packed_end = file, start, b"", 0, None
        file.seek(start)
        raw = file.read(READ_BYTES)
        self.empty = not raw
        self.unpack = zlib.decompressobj(31) if raw[:2] == b"\x1f\x8b" else None
        if self.unpack and raw[3:4] == b"\x04" and raw[12:16] == b"sl\x08\0":
            self.packed_end = start + struct.unpack("<I", raw[16:20])[0]
        self._add(raw)

    def _add(self, raw: bytes) -> None:
        self.held += self.unpack.decompress(raw, READ_BYTES) if self.unpack else raw

    def _more(self) -> bool:
        """Unpack some more; False at the end of the record's member or of the file."""
        if self.unpack and self.unpack.eof:
            return False
        raw = self.unpack.unconsumed_tail if self.unpack else b""
        raw = raw or self.file.read(READ_BYTES)
        if not raw:
            if self.unpack:
                raise ValueError(f"record at byte {self.start} is cut short")
            return False
        self._add(raw)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with ``mark``; None if the record ends before."""
        found = self.held.find(mark)
        while found < 0:
            seen = max(len(self.held) - len(mark), 0)
            if not self._more():
                return None
            found = self.held.find(mark, seen)
        return self.read(found + len(mark))

    def read(self, size: int) -> bytes:
        parts, missing = [self.held[:size]], size - len(self.held)
        self.held = self.held[size:]
        while missing > 0:
            if not self._more():
                raise ValueError(f"record at byte {self.start} is cut short")
            parts.append(self.held[:missing])
            self.held = self.held[missing:]
            missing -= len(parts[-1])
        self.taken += size
        return b"".join(parts)

    def end(self, length: int) -> int:
        """Where the next record starts, given this one's unpacked ``length``."""
        if not self.unpack:
            return self.start + length
        if self.packed_end:
            return self.packed_end
        while self._more():
            self.held = b""
        return self.file.tell() - len(self.unpack.unused_data)


def read_records(file: pa.NativeFile, wanted=lambda fields: True, payload: bool = True) -> Iterator[dict]:
    """Records of an open archive file whose WARC headers are ``wanted``, as rows of :data:`SCHEMA`."""
    start = 0
    while True:
        record = _Record(file, start)
        if record.empty:
            return
        head = record.until(_END)
        if head is None or not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {start}")
        fields = _fields(head)
        size = int(fields["content-length"])
        if wanted(fields):
            row = {column: fields.get(name) for column, name in HEADER_COLUMNS.items()}
            row |= {"headers": list(fields.items()), "payload": None, "payload_length": size}
            left = size
            if fields.get("content-type", "").startswith("application/http") and size:
                http = record.until(_END)
                if http is None or record.taken > len(head) + size:
                    raise ValueError(f"no end of the HTTP headers at byte {start}")
                left -= len(http)
                row["payload_length"] = left
                if row["record_type"] == "revisit":
                    row["payload_length"] = int(_fields(http).get("content-length", 0))
            if payload and row["record_type"] != "revisit":
                row["payload"] = record.read(left)
            yield row
        start = record.end(len(head) + size + len(_END))


# ------------------------------------------------------------------- data source
def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class ArchiveFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads the records of all archive files in a folder, or of one file."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.path, self.columns, self.tests = options["path"], schema.fieldNames(), []
        unknown = set(self.columns) - {f.split()[0] for f in SCHEMA.split(", ")}
        if unknown:
            raise ValueError(f"a WARC record has no column {sorted(unknown)}")

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            name = HEADER_COLUMNS.get(test.attribute[0]) if hasattr(test, "attribute") and len(test.attribute) == 1 else None
            if name and isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append((name, test))
            else:
                yield test

    def _wanted(self, fields: dict[str, str]) -> bool:
        for name, test in self.tests:
            value = fields.get(name)
            if value is None or isinstance(test, EqualTo) and value != test.value \
                    or isinstance(test, In) and value not in test.value \
                    or isinstance(test, StringStartsWith) and not value.startswith(test.value):
                return False
        return True

    def partitions(self) -> list[ArchiveFiles]:
        store, path = _open_folder(self.path)
        found = store.get_file_info(path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(path))
        files = sorted((f for f in files if f.is_file and f.path.endswith(SUFFIXES)
                        and not f.base_name.startswith(("_", "."))), key=lambda f: f.path)
        groups, held = [[]], 0
        for file in files:
            if groups[-1] and held + file.size > TASK_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(file.path)
            held += file.size
        return [ArchiveFiles(group) for group in groups]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_length": pa.int64(), "headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        store, _ = _open_folder(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for row in read_records(file, self._wanted, "payload" in self.columns):
                    rows.append({c: row[c] for c in self.columns})
                    held += 500 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


class Written(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of (record_id, target_uri, payload, refers_to) as gzipped archive files.

    A task writes under hidden names; only files of tasks that succeeded get their
    final names, so a lost executor or a repeated task leaves no record behind.
    """

    def __init__(self, options: dict[str, str]):
        self.path, self.level = options["path"], int(options.get("compressionlevel", "4"))
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, path = _open_folder(self.path)
        store.create_dir(path, recursive=True)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _open_folder(self.path)
        names, out, size = [], None, 0
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    if out is None:
                        names.append(f"records-{uuid.uuid4().hex}.warc.gz")
                        out, size = store.open_output_stream(f"{folder}/.{names[-1]}", compression=None), 0
                        size += out.write(gzip_member(self._about(names[-1]), self.level))
                    record = web_record(row["record_id"], row["target_uri"], row["payload"] or b"", row["refers_to"], self.date)
                    size += out.write(gzip_member(record, self.level))
                    if size > FILE_BYTES:
                        out.close()
                        out = None
        finally:
            if out is not None:
                out.close()
        return Written(names)

    def _about(self, name: str) -> bytes:
        text = b"format: WARC File Format 1.1\r\n"
        return _headers("WARC/1.1", {
            "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self.date,
            "WARC-Filename": name, "Content-Type": "application/warc-fields", "Content-Length": str(len(text))}) + text + _END

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _open_folder(self.path)
        for message in filter(None, messages):
            for name in message.names:
                store.move(f"{folder}/.{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = _open_folder(self.path)
        for message in filter(None, messages):
            for name in message.names:
                store.delete_file(f"{folder}/.{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder instead")
        return WarcWriter(self.options)


def use_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let it push filters down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# ------------------------------------------------------------------ archives of pages
def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Add a record for every row of ``pages`` (page_id, url, html) to the archives in ``folder``.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one
    with the largest id holds it and the others are revisits of that record.  NULL
    html is empty, a NULL url is left out and control characters in it are
    percent-encoded.  Rows without an id are responses under a random record id.
    """
    use_warc(pages.sparkSession)
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    # One row per content that occurs more than once, so the join rarely has to move a page.
    kept = (digests.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("kept"), F.count("page_id").alias("copies")).filter("copies > 1").drop("copies"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    records = named.join(kept, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), "payload",
        F.when(F.col("page_id") != F.col("kept"), name(F.col("kept"))).alias("refers_to"))
    with large_rows(pages.sparkSession, 500):
        records.write.format("warc").mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` say about their pages, without unpacking any content."""
    use_warc(spark)
    columns = "record_id string, record_type string, refers_to string, payload_digest string, payload_length long"
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = spark.read.format("warc").schema(columns).load(folder)
    return records.filter(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def pages_through_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives and report what their headers hold."""
    folder = new_run_dir(spark, "page-archives")
    write_pages(read_source(spark, source_dir, "pages"), folder)
    return read_pages(spark, folder)
