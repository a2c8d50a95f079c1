"""WARC archives as a Spark data source.

Writing: ``df.write.format("warc")`` puts each task's records into gzip-
compressed archives, one gzip member a record, and starts a new archive at
``maxFileBytes``. When all tasks are through, a manifest names the archives
that count, so those of tasks that were lost and repeated are never read.

Reading: small archives share a partition. A record's headers are parsed first;
comparisons of header columns are applied there, and the payload of a record
that doesn't pass, or that nobody asked for (``payload`` = ``false``), is
skipped without being kept or decoded.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from stratiform.session import new_work_folder, ship_package, written

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string,"
    " payload_digest string, payload_bytes bigint, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1_000


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, and the path within."""
    path = re.sub(r"^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path)) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


def _digest_header(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _hex_digest(header: str | None) -> str | None:
    """Lower-case hex of a SHA-1 label, which archives write in base 32 or hex; other labels as they are."""
    if not header or not header.lower().startswith("sha1:"):
        return header
    value = header[5:]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def encode_record(row) -> bytes:
    """One record: an HTTP response with its payload, or for a revisit its headers alone."""
    kind = row["record_type"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (b"" if kind == "revisit" else bytes(row["payload"] or b""))
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", row["date"]),
        # White space and control characters can't stand in a header.
        ("WARC-Target-URI", row["target_uri"] and re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: quote(m[0]), row["target_uri"])),
        ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"),
        ("WARC-Profile", REVISIT_PROFILE if kind == "revisit" else None),
        ("WARC-Payload-Digest", _digest_header(row["payload_digest"])),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None and value != "")
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(file) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found: dict[str, str] = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(file, tests: list[Filter], payload: bool) -> Iterator[tuple]:
    """The records of an open archive that pass ``tests``, as rows of ``SCHEMA``."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:60]!r}")
        headers = _headers(file)
        left = int(headers["content-length"])
        row: dict = {column: headers.get(name) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = _hex_digest(row["payload_digest"])
        if all(passes(test, row) for test in tests):
            size, content = left, None
            if headers.get("content-type", "").startswith("application/http"):
                start = file.tell()
                http = _headers(file)
                left -= file.tell() - start
                size = int(http.get("content-length", left)) if row["record_type"] == "revisit" else left
            if payload and row["record_type"] != "revisit":
                content = file.read(left)
                left = 0
            yield (*row.values(), size, content)
        while left:
            skipped = len(file.read(min(left, 1 << 20)))
            if not skipped:
                raise EOFError("the archive ends within a record")
            left -= skipped


def passes(test: Filter, row: dict) -> bool:
    """Whether a row's headers meet a comparison; a missing header meets none."""
    value = row[test.attribute[0]]
    if value is None:
        return False
    if isinstance(test, EqualTo):
        return value == test.value
    if isinstance(test, In):
        return value in test.value
    return isinstance(test, IsNotNull) or value.startswith(test.value)


@dataclass
class Archives(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = str(options.get("payload", "true")).lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", 64 << 20))
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith, IsNotNull)) and len(test.attribute) == 1 and test.attribute[0] in HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        store, folder = _file_system(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True)) if f.type == fs.FileType.File]
        named = {name for f in files if f.base_name.startswith("manifest-") for name in json.loads(store.open_input_stream(f.path).read())}
        archives = [f for f in files if f.base_name.endswith((".warc", ".warc.gz")) and (not named or f.base_name in named)]
        parts: list[InputPartition] = []
        room = 0
        for f in sorted(archives, key=lambda f: f.path):
            if f.size > room:
                parts.append(Archives([]))
                room = self.partition_bytes
            parts[-1].paths.append(f.path)
            room -= f.size
        return parts or [Archives([])]

    def read(self, partition: Archives) -> Iterator[tuple]:
        store, _ = _file_system(self.path)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as raw:
                with gzip.open(raw) if path.endswith(".gz") else store.open_input_file(path) as file:
                    yield from read_records(file, self.tests, self.payload)


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.file_bytes = int(options.get("maxFileBytes", 256 << 20))

    def write(self, rows: Iterator) -> Written:
        store, folder = _file_system(self.path)
        store.create_dir(folder, recursive=True)
        names: list[str] = []
        out = None
        for row in rows:
            if out is None:
                names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                out = store.open_output_stream(f"{folder}/{names[-1]}", compression=None)
            out.write(gzip.compress(encode_record(row), 6))
            if out.tell() >= self.file_bytes:
                out.close()
                out = None
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _file_system(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/manifest-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([name for m in messages if m for name in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Archives without a manifest entry are never read."""


class WarcDataSource(DataSource):
    """Format ``warc``; options ``path``, ``payload``, ``partitionBytes``, ``maxFileBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; choose another folder to replace them")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with comparisons of columns handed to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, date: str | None = None) -> DataFrame:
    """A record for each page (page_id, url, html): a response, or a revisit of an equal payload.

    Of equal payloads of ``REVISIT_BYTES`` or more, the page with the largest
    page_id keeps the payload; null html is an empty payload, null url leaves
    the header out, other columns are ignored. Repeated rows give repeated
    records. Page ids must not be null.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    # Written first, so that the join deals out both sides anew and can split a payload that very many pages share.
    keepers = written(
        sized.filter(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", "keeper"),
        "warc-payloads",
    )
    revisit = F.col("keeper").isNotNull() & (F.col("keeper") != F.col("page_id"))
    joined = sized.join(keepers, (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= REVISIT_BYTES), "left")
    return joined.select(
        page_uri(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.when(revisit, page_uri(F.col("keeper"))).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def page_uri(page_id):
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def page_of(uri):
    return F.regexp_extract(uri, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as WARC archives and report each record as the archives hold it.

    ``folder``: where, by default a new folder on the session's shared storage.
    """
    spark = pages.sparkSession
    register(spark)
    folder = folder or new_work_folder(spark, "warc")
    page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").option("payload", "false").load(folder).select(
        page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of(F.col("refers_to")).alias("refers_to"),
    )
