"""WARC archives: writing, normalising to one gzip member per record, reading.

Crawlers often compress a whole archive as a single gzip stream, which can only
be read from its start.  The normaliser inflates such a stream once, rewrites
every record as a gzip member of its own and writes a sidecar index of record
offsets, so that readers can fetch any record directly.

Tasks write to the shared work folder under names of their own and report what
they have finished; a repeated task leaves an unreported file, never a wrong one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import (new_folder, one_per_task, open_shared, read_table, remove_folder, settle,
                                  small_batches)

MIN_REVISIT_BYTES = 1000
_LEVEL = 4
_CHUNK = 1 << 20
_RECORD = "urn:page:"


def record_head(page_id: int, url: str | None, date: str, digest: str, payload_bytes: int,
                refers_to: int | None) -> bytes:
    """The WARC and HTTP headers of one page; a revisit carries no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    target = quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"{_RECORD}{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_RECORD}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {payload_bytes}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_RECORD}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    length = len(http) + (payload_bytes if refers_to is None else 0)
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {length}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def read_head(stream: BinaryIO) -> dict[str, str] | None:
    """The next record's WARC headers, or None at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    head = {"version": line.strip().decode()}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        head[name.strip()] = value.strip()
    return head


def normalise(source: BinaryIO, archive: BinaryIO, index: BinaryIO) -> int:
    """Rewrite a gzip stream of records as one member per record, with an index
    line (id, type, offset, length) each.  Holds one chunk in memory at a time."""
    offset = records = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while (head := read_head(stream)) is not None:
            member, start = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31), offset

            def put(data: bytes) -> int:
                archive.write(data)
                return len(data)

            fields = [f"{name}: {value}" for name, value in head.items() if name != "version"]
            offset += put(member.compress("\r\n".join([head["version"], *fields]).encode() + b"\r\n\r\n"))
            left = int(head["Content-Length"])
            while left:
                part = stream.read(min(left, _CHUNK))
                if not part:
                    raise EOFError("the archive ends inside a record")
                left -= len(part)
                offset += put(member.compress(part))
            offset += put(member.compress(b"\r\n\r\n"))
            offset += put(member.flush())
            index.write(json.dumps({"id": head["WARC-Record-ID"], "type": head["WARC-Type"],
                                    "offset": start, "length": offset - start}).encode() + b"\n")
            records += 1
    return records


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write (page_id, url, html, digest, payload_bytes, refers_to) rows as one
    gzip stream per task; returns the archives (url, records) once written."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, records, file = f"{folder}/raw/{uuid.uuid4().hex}.warc.gz", 0, None
        packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
        for batch in small_batches(batches):
            file = file or open_shared(name, write=True)
            for page in batch.to_pylist():
                head = record_head(page["page_id"], page["url"], date, page["digest"],
                                   page["payload_bytes"], page["refers_to"])
                body = b"" if page["refers_to"] is not None else page["html"]
                file.write(packer.compress(head + body + b"\r\n\r\n"))
                records += 1
        if file:
            file.write(packer.flush())
            file.close()
            yield pa.RecordBatch.from_pydict({"url": [name], "records": [records]})

    return settle(pages.mapInArrow(run, "url string, records long"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive; returns (url, index, records) of the new ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch.column(0).to_pylist():
                name = f"{folder}/records/{uuid.uuid4().hex}.warc.gz"
                with open_shared(url) as source, open_shared(name, True) as archive, open_shared(f"{name}.idx", True) as index:
                    records = normalise(source, archive, index)
                yield pa.RecordBatch.from_pydict({"url": [name], "index": [f"{name}.idx"], "records": [records]})

    return settle(one_per_task(archives.select("url"), "url")
                  .mapInArrow(run, "url string, index string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Fetch every record through its archive's index: (page_id, payload_bytes,
    payload_digest, record_type, refers_to).  Payloads are hashed again; one that
    does not match its header raises an error."""
    def number(field: str | None) -> int | None:
        return int(field.removeprefix(f"<{_RECORD}").removesuffix(">")) if field else None

    def rows(url: str, index: str) -> Iterator[tuple]:
        with open_shared(url) as archive, open_shared(index) as lines:
            for line in lines.read().splitlines():
                entry = json.loads(line)
                archive.seek(entry["offset"])
                record = io.BytesIO(gzip.decompress(archive.read(entry["length"])))
                head = read_head(record)
                digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["Payload-Length"])
                if head["WARC-Type"] == "response":
                    payload = record.read(int(head["Content-Length"])).partition(b"\r\n\r\n")[2]
                    if (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
                        raise ValueError(f"damaged record {entry['id']} in {url}")
                yield (number(head["WARC-Record-ID"]), size, digest, head["WARC-Type"],
                       number(head.get("WARC-Refers-To")))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for url, index in zip(*(c.to_pylist() for c in batch.columns[:2])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows(url, index)), kinds)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return one_per_task(archives.select("url", "index"), "url").mapInArrow(run, schema)


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  date: str | None = None) -> DataFrame:
    """Write every page to normalised WARC archives under ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the
    largest id holds the payload and the others refer to it.  Null html is an
    empty payload; a null url is replaced by the page's record id; ids are
    expected to be unique and not null; an empty table gives no archives.
    Returns the archives as (url, index, records).
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"))
    long_ones = (rows.where(F.col("payload_bytes") >= min_revisit_bytes)
                 .select("page_id", F.sha2("html", 256).alias("content")))
    holders = (long_ones.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
               .where("n > 1"))
    revisits = (long_ones.join(holders, "content").where("page_id <> refers_to")
                .select("page_id", "refers_to").distinct())
    records = (rows.join(revisits, "page_id", "left")
               .select("page_id", "url", "html", F.sha1("html").alias("digest"), "payload_bytes", "refers_to"))
    return normalise_archives(write_archives(records, folder, date), folder)


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder and read the archives back."""
    folder = new_folder(spark, "warc")
    report = settle(read_archives(archive_pages(read_table(spark, data_dir, "pages"), folder)))
    remove_folder(spark, folder)
    return report
