"""Web archives as a Spark data source, and pages archived with revisit records."""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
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
    WriterCommitMessage,
)

from farebox.llm.shared_files import located, new_name
from farebox.session import configure, materialize, scratch_path, ship_package

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Columns that a record's own headers decide, so that a filter on them can skip its payload.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def record(row: dict) -> bytes:
    """One archive record of a captured page.

    A revisit keeps the page's HTTP headers, which state the payload's length,
    and leaves the payload to the record it refers to.
    """
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {row['date']}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_one_line(row['target_uri'])}")
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_headers(source) -> dict[str, str] | None:
    """The next header block as lower-case names and values; None at the end of the file."""
    first = source.readline()
    while first in (b"\r\n", b"\n"):
        first = source.readline()
    if not first:
        return None
    found = {"": first.decode("utf-8", "replace").strip()}
    while (line := source.readline().strip()) != b"":
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcReader(DataSourceReader):
    """Reads one file per task. Equality filters on header columns are applied
    to a record's headers, and the payload of a record that fails them is
    passed over unread."""

    def __init__(self, options: dict):
        self.folder, self.wanted = options["path"], {}
        self.with_payload = options.get("payload", "true") != "false"

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = located(self.folder)
        files = system.get_file_info(pyarrow.fs.FileSelector(path))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path) if f.path.endswith(".warc")]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:
            return
        system, _ = located(self.folder)
        with system.open_input_file(partition.path) as raw, io.BufferedReader(raw, 1 << 20) as source:
            while (headers := read_headers(source)) is not None:
                end = source.tell() + int(headers["content-length"])
                row = {column: headers.get(name) for column, name in HEADERS.items()}
                for column in ("record_id", "refers_to"):
                    row[column] = row[column] and row[column].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if all(row[column] in values for column, values in self.wanted.items()):
                    http = read_headers(source) or {}
                    payload = None
                    if self.with_payload and row["record_type"] == "response":
                        payload = source.read(end - source.tell())
                        if digest(payload) != row["payload_digest"]:
                            raise ValueError(f"damaged payload of {row['record_id']} in {partition.path}")
                    yield (*row.values(), int(http.get("content-length", 0)), payload)
                source.seek(end)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a name of its own; the files of finished
    tasks get their lasting names when all are done."""

    def __init__(self, options: dict):
        self.folder = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        out = name = None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    name = new_name(self.folder, TaskContext.get().partitionId(), ".warc.open")
                    system, path = located(name)
                    out = system.open_output_stream(path, buffer_size=1 << 20)
                out.write(record(row))
        if out is not None:
            out.close()
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        for done in messages:
            if done is not None and done.path:
                system, path = located(done.path)
                system.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        for done in messages:
            if done is not None and done.path:
                system, path = located(done.path)
                system.delete_file(path)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc")``.

    Option ``payload=false`` reads headers alone.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; use append mode")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with filters passed down to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(
    pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest id holds the payload and the others refer to it. Payloads
    are compared by SHA-1 and length. Only digests are grouped, combined
    before the shuffle, so a payload that a third of all pages share is no
    burden. NULL html counts as empty; a page without an id is always a
    response. Rows that repeat the largest id are responses too.
    """
    register_warc(pages.sparkSession)
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", body.alias("payload")).withColumns(
        {"sha": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    repeated = materialize(
        keyed.where(F.col("size") >= least_revisit_bytes)
        .groupBy("sha", "size")
        .agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least"))
        .where("holder <> least")
        .select("sha", "size", "holder")
    )
    revisit = F.col("page_id") != F.col("holder")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("none")))
    rows = keyed.join(repeated, ["sha", "size"], "left").select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        F.when(revisit, urn(F.col("holder"))).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.col("size").cast("long").alias("payload_bytes"),
        "payload",
    )
    rows.write.format("warc").mode("append").save(folder)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the archive's records."""
    configure(spark)
    archive = scratch_path(spark, "warc")
    archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) AS long)")
    return spark.read.format("warc").load(archive).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )
