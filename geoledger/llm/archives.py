"""Web archives in ZIP packages: written from page tables, read back by ranges.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, in which
every WARC record is compressed on its own, and ``indexes/index.jsonl``, which
says where each record lies. The reader parses the central directory (also in its
ZIP64 form), reads the index, and fetches records by byte range, so no package is
ever extracted and several tasks can read one package.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.session import materialize, new_run_dir
from geoledger.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, also under the scheme names that Hadoop has for S3."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@dataclass
class Member:
    """A member of a ZIP file, as its central directory describes it."""

    name: str
    method: int
    size: int
    header: int

    def data_offset(self, file) -> int:
        """Where the bytes of a stored member start."""
        if self.method != 0:
            raise ValueError(f"{self.name} is compressed and cannot be read by range")
        names, extra = struct.unpack("<HH", file.read_at(4, self.header + 26))
        return self.header + 30 + names + extra


def zip_members(file) -> dict[str, Member]:
    """Members of a ZIP file by name, from its central or ZIP64 central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        where = tail_at + end - 20
        locator = file.read_at(20, where)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator")
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, names, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + names].decode()
        fields = at + 46 + names
        end_fields = fields + extra
        while fields + 4 <= end_fields:
            kind, width = struct.unpack_from("<HH", directory, fields)
            if kind == 1:  # 64-bit values, only for fields that overflowed, in this order
                values = iter(struct.unpack_from(f"<{width // 8}Q", directory, fields + 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            fields += 4 + width
        members[name] = Member(name, method, packed, header)
        at = end_fields + comment
    return members


def record_bytes(
    page_id: int | None, url: str | None, digest: str, size: int, first: int | None, payload: bytes, date: str
) -> bytes:
    """One WARC record; ``first`` names the record whose payload a revisit repeats."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {size}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if first is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{first}>")
        payload = b""
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload of one WARC record, in the columns of ``read_archives``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(headers["Content-Length"])]

    def number(name: str) -> int | None:
        digits = headers[name].rpartition(":")[2].rstrip(">")
        return int(digits) if digits else None

    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": headers.get("WARC-Target-URI"),
        "payload_bytes": int(headers["X-Payload-Length"]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number("WARC-Refers-To") if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def write_archives(
    pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, archive_bytes: int = 32 << 20
) -> DataFrame:
    """Write each page as a WARC record into packages under ``folder``; return their paths.

    The payload is the html in UTF-8. Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest id is stored as a response and
    the others refer to it. A null html is an empty payload. Rows that repeat an id
    with the same html are all responses, and so are rows without an id. A null url leaves out the
    address. Other
    columns are ignored. A task that is repeated writes new files; only those of
    the successful attempt are returned.
    """
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    repeats = (F.octet_length("payload") >= min_revisit_bytes) & (F.col("first") < F.col("page_id"))
    rows = rows.join(first, "digest").withColumn("first", F.when(repeats, F.col("first")))

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        data, index = io.BytesIO(), []

        def package() -> pa.RecordBatch:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_STORED) as archive:
                archive.writestr(DATA, data.getbuffer())
                archive.writestr(INDEX, "".join(json.dumps(line) + "\n" for line in index))
            name = f"{uuid.uuid4().hex}.zip"
            store.create_dir(path, recursive=True)
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(buffer.getbuffer())
            found = pa.record_batch([[f"{folder}/{name}"], [len(index)]], ["path", "records"])
            data.seek(0)
            data.truncate()
            index.clear()
            return found

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "digest", "first", "payload")]
            for page_id, url, digest, earlier, payload in zip(*columns, strict=True):
                number, payload = page_id.as_py(), payload.as_py()
                digest = b32encode(bytes.fromhex(digest.as_py())).decode()
                record = record_bytes(
                    number, url.as_py(), digest, len(payload), earlier.as_py(), payload, date
                )
                at = data.tell()
                data.write(gzip.compress(record, 1, mtime=0))
                index.append({"page_id": number, "offset": at, "length": data.tell() - at})
                if data.tell() >= archive_bytes:
                    yield package()
        if index:
            yield package()

    return materialize(rows.mapInArrow(write, "path string, records bigint"))


def read_archives(archives: DataFrame, *, range_bytes: int = 4 << 20) -> DataFrame:
    """Read the records of packages named in the column ``path``.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (bare upper-case
    base32 SHA-1; both of the full payload), ``record_type``, ``refers_to`` and
    ``payload`` (null for revisits). Repeated paths are read once; no paths give no rows.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = open_store(uri)
                found: list[tuple[str, int, list[int]]] = []
                with store.open_input_file(path) as file:
                    members = zip_members(file)
                    base = members[DATA].data_offset(file)
                    index = members[INDEX]
                    lines = file.read_at(index.size, index.data_offset(file)).splitlines()
                size = range_bytes
                for line in map(json.loads, lines):
                    if size >= range_bytes:
                        found.append((uri, base + line["offset"], []))
                        size = 0
                    found[-1][2].append(line["length"])
                    size += line["length"]
                if found:
                    columns = zip(*found, strict=True)
                    yield pa.record_batch([pa.array(c) for c in columns], ["path", "start", "lengths"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as file:
                    data = file.read_at(sum(row["lengths"]), row["start"])
                found, at = [], 0
                for length in row["lengths"]:
                    found.append(parse_record(gzip.decompress(data[at : at + length])))
                    at += length
                yield pa.RecordBatch.from_pylist(found, schema=RECORDS)

    pieces = archives.select("path").distinct().mapInArrow(
        ranges, "path string, start bigint, lengths array<bigint>"
    )
    # The rows are few and small, but each stands for megabytes to read: a stated number keeps them apart.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, "path", "start").mapInArrow(
        records,
        "page_id bigint, url string, payload_bytes bigint, payload_digest string,"
        " record_type string, refers_to bigint, payload binary",
    )


RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record holds."""
    folder = new_run_dir(spark, "web_archives")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder)).drop("payload")
