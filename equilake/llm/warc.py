"""Web archives: writing pages as WARC records and reading archives back in sequence.

Every record is a gzip member of its own, so an archive can be read from any
record on and appended to. A page whose payload another page has too is stored
as a revisit of that page, without the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.session import run_dir
from equilake.sinks.tables import stage
from equilake.sources.tables import read_table

#: An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 1_000_000_000
RECORD_ID = "<urn:page:{}>"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, url string, record_type string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary, intact boolean, archive string")
#: How a gzip member begins.
MAGIC = b"\x1f\x8b\x08"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {RECORD_ID.format(page)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives below ``folder``.

    Returns the archives written: ``archive`` (path) and ``records``. The payload
    is the html in UTF-8, null being empty. Of pages with equal payloads of at
    least ``least`` bytes, the one with the largest page_id is a response and the
    others revisit it. Page ids occur once; a null url is left out. Other
    columns are ignored, and no pages give no archives. A task that runs again
    writes new files, and only those of the run that counts are returned.
    """
    root = f"{folder}/archives-{uuid.uuid4().hex}"
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keys = stage(pages.select("page_id", F.unhex(F.sha1("html")).alias("key"),
                              (F.octet_length("html") >= least).alias("shared")), folder)
    heads = stage(keys.where("shared").groupBy("key").agg(F.max("page_id").alias("head"), F.count("*").alias("n"))
                  .where("n > 1").select("key", "head"), folder)
    revisits = keys.where("shared").join(heads, "key").where("page_id <> head").select("page_id", "head")
    planned = pages.join(revisits, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        store.create_dir(base, recursive=True)
        file = name = None
        size = count = 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file, size, count = store.open_output_stream(f"{base}/{name}", compression=None), 0, 0
                data = record(row["page_id"], row["url"], row["html"].encode(), row["head"], date)
                file.write(data)
                size, count = size + len(data), count + 1
                if size >= ARCHIVE_BYTES:
                    file.close()
                    yield written(name, count)
                    file = None
        if file is not None:
            file.close()
            yield written(name, count)

    def written(name: str, count: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"archive": [f"{root}/{name}"], "records": [count]})

    return stage(planned.mapInArrow(write, "archive string, records long"), folder)


class Members:
    """The decompressed bytes of an archive, one gzip member after the other.

    A damaged member ends where it can't be decompressed any more, and reading
    goes on where the next one begins.
    """

    def __init__(self, stream: pa.NativeFile, size: int = 1 << 20) -> None:
        self.stream, self.size, self.rest = stream, size, b""

    def __iter__(self) -> Iterator[Iterator[bytes]]:
        while self.rest or self.more():
            yield self.member()

    def more(self) -> bool:
        self.rest = self.stream.read(self.size)
        return bool(self.rest)

    def member(self) -> Iterator[bytes]:
        unzip = zlib.decompressobj(wbits=31)
        while not unzip.eof and (self.rest or self.more()):
            try:
                data = unzip.decompress(self.rest, self.size)
            except zlib.error:
                self.skip()
                return
            self.rest = unzip.unused_data if unzip.eof else unzip.unconsumed_tail
            yield data

    def skip(self) -> None:
        """Go to the next place after this one where a member may begin."""
        held = self.rest[1:]
        while (at := held.find(MAGIC)) < 0:
            if not self.more():
                return
            held = held[-2:] + self.rest
        self.rest = held[at:]


def headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def number(value: str | None) -> int | None:
    return int(value) if value and value.isascii() and value.isdigit() else None


def agrees(stated: str | None, data: bytes) -> bool | None:
    """Whether ``data`` has the stated SHA-1 digest; None if no such digest is stated."""
    kind, _, value = (stated or "").partition(":")
    return value.upper() == digest(data) if kind.lower() == "sha1" and len(value) == 32 else None


def parsed(member: Iterator[bytes]) -> dict:
    """One record. What its headers don't say is None."""
    data = bytearray()
    at = -1
    for part in member:
        data += part
        if (at := data.find(b"\r\n\r\n")) >= 0:
            break
    head = headers(bytes(data[:at])) if at >= 0 else {}
    del data[:at + 4 if at >= 0 else len(data)]
    for part in member:
        data += part
    length = number(head.get("content-length"))
    block = bytes(data[:length])
    http, payload = b"", block
    if head.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit = head.get("warc-type") == "revisit"
    wanted = head.get("warc-payload-digest")
    checks = [length is not None and data[length:] == b"\r\n\r\n" or False,
              agrees(head.get("warc-block-digest"), block), None if revisit else agrees(wanted, payload)]
    return {
        "record_id": head.get("warc-record-id"), "url": head.get("warc-target-uri"),
        "record_type": head.get("warc-type"), "refers_to": head.get("warc-refers-to"),
        "payload_bytes": number(headers(http).get("content-length")) if revisit else len(payload),
        "payload_digest": wanted and wanted.removeprefix("sha1:"), "payload": None if revisit else payload,
        "intact": False if False in checks else True if True in checks[1:] else None,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives whose paths are in column ``archive``, read in sequence.

    Each record is decompressed as it is read, framed by its content length and
    held against its digests. ``intact`` is false where they differ and where a
    record is damaged or cut off, and null where no SHA-1 digest is stated. A damaged record gives a row
    with what could be read, even if that is nothing, and reading goes on after it. Records
    of every type are returned, with their ids as text. A revisit has the length
    and digest of the full payload but no payload. ``payloads`` false leaves all
    payloads null. Other columns are ignored, and no archives give no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for member in Members(stream):
                        row = parsed(member) | {"archive": path}
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += 200 + len(row["payload"] or b"")
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ("intact", pa.bool_()), ("archive", pa.string())])
    paths = archives.select("archive")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def page_of(record_id: str) -> F.Column:
    """The page that a record id in this column names; null for ids of other archives."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    archives = write_archives(read_table(spark, data_dir, "pages"), run_dir(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "url", "intact")
