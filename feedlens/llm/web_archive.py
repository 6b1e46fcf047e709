"""Web archives: write crawled pages as WARC records and read the archives back.

Each record is a gzip member of its own, so a reader can start at any record and a damaged
one does not spoil the rest. A page whose payload equals that of another page is stored as
a short ``revisit`` record that names it. Archives are written and read through
``pyarrow.fs``, so the folder can be on any file system that pyarrow knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table

ARCHIVE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Reading tasks for each core at most.
READ_TASKS = 8


class ArchiveError(ValueError):
    """An archive breaks the format, or a record does not match its digest."""


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_text(value: str) -> str:
    """A header's value on one line: control characters would break the framing."""
    return re.sub(r"[\x00-\x1f\x7f]+", " ", value).strip()


def encode_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as one gzip member."""
    fields = {**headers, "WARC-Block-Digest": sha1_label(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, zlib.MAX_WBITS | 16)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a file, read and unpacked piece by piece."""
    unpacker, parts, rest = None, [], b""
    while rest or (rest := stream.read(READ_BYTES)):
        unpacker = unpacker or zlib.decompressobj(zlib.MAX_WBITS | 16)
        try:
            parts.append(unpacker.decompress(rest))
        except zlib.error as error:
            raise ArchiveError(f"damaged gzip member: {error}") from error
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = None, []
    if unpacker:
        raise ArchiveError("the file ends inside a gzip member")


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream) -> Iterator[Record]:
    """The records of one archive in file order, each checked against its length and digest."""
    for member in members(stream):
        head, found, rest = member.partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ArchiveError("a member does not start with a record header")
        headers = parse_headers(head)
        length = int(headers.get("content-length", -1))
        block = rest[:max(length, 0)]
        if length < 0 or len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ArchiveError("a record's length differs from its Content-Length")
        if headers.get("warc-block-digest", sha1_label(block)) != sha1_label(block):
            raise ArchiveError("a record differs from its digest")
        yield Record(headers, block)


def page_record(key: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A page as a ``response`` record, or as a ``revisit`` of page ``refers_to``.

    Both keep the HTTP header, so the length of a payload that is stored elsewhere is known.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Target-URI": header_text(url),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": sha1_label(payload),
    }
    if refers_to is None:
        return encode_record(headers, http.encode() + payload)
    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return encode_record(headers, http.encode())


def page_key(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def full_address(spark: SparkSession, folder: str) -> str:
    """The folder's address with its file system; without one it is where Spark's own paths lie."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's full address, and the folder's path on it."""
    if not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)


def revisits(pages: DataFrame, key: str, html: str) -> DataFrame:
    """(page, refers_to) of every page whose payload another page with a larger key has too.

    Only digests are grouped, and the largest key is found before the shuffle's end, so a
    payload that a third of all pages share costs no more than others.
    """
    digests = pages.where(F.octet_length(html) >= MIN_REVISIT_BYTES).select(
        F.col(key).alias("page"), F.unhex(F.sha1(F.col(html).cast("binary"))).alias("digest"))
    largest = (digests.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count("*").alias("pages"))
               .where("pages > 1").drop("pages"))
    return digests.join(largest, "digest").where("page < refers_to").select("page", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write a WARC record for every page and return (path, records) of each archive.

    A null url or html counts as empty; rows with a null key have no record id and raise an
    error. An archive is closed once it holds ``ARCHIVE_BYTES``. The returned list is stored:
    files left by tasks that were run again are not in it.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    folder = full_address(spark, folder)
    rows = pages.select(F.col(key).alias("page"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    rows = rows.join(revisits(rows, "page", "html"), "page", "left")

    def write(batches):
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        out, path, size, count = None, "", 0, 0
        for batch in batches:
            refers_to = batch.refers_to.astype("Int64")
            for page, address, text, other in zip(batch.page, batch.url, batch.html, refers_to):
                if out is None:
                    path, size, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(path, compression=None)
                record = page_record(int(page), address, text.encode(), None if pd.isna(other) else int(other))
                out.write(record)
                size, count = size + len(record), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    listing = f"{folder}/listing"
    rows.mapInPandas(write, "path string, records long").write.parquet(listing)
    return spark.read.parquet(listing)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives listed in ``archives.path``, one row each.

    ``folder`` names the file system on which the paths lie. ``payload`` is the page's bytes,
    null for a revisit; ``payload_digest`` is lower-case hex. A damaged archive raises an error.
    """
    spark = archives.sparkSession
    bound_batches(spark)
    folder = full_address(spark, folder)
    # The list is short, but each of its rows stands for a whole archive.
    tasks = max(1, min(archives.count(), READ_TASKS * spark.sparkContext.defaultParallelism))

    def read(batches):
        files, _ = file_system(folder)
        for batch in batches:
            for path in batch.path:
                with files.open_input_stream(path, compression=None) as stream:
                    yield from in_frames(map(page_row, read_records(stream)))

    return archives.repartition(tasks).mapInPandas(
        read, "page long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")


def page_row(record: Record) -> dict:
    http, _, payload = record.block.partition(b"\r\n\r\n")
    kind, digest = record.headers["warc-type"], record.headers["warc-payload-digest"]
    if kind == "response" and sha1_label(payload) != digest:
        raise ArchiveError("a payload differs from its digest")
    other = record.headers.get("warc-refers-to")
    return {
        "page": page_key(record.headers["warc-record-id"]), "url": record.headers["warc-target-uri"],
        "record_type": kind, "refers_to": page_key(other) if other else None,
        "payload_bytes": int(parse_headers(http)["content-length"]),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "payload": payload if kind == "response" else None,
    }


def in_frames(rows: Iterator[dict], max_bytes: int = 8 << 20) -> Iterator[pd.DataFrame]:
    """Rows as data frames whose payloads hold about ``max_bytes`` at most."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row["payload"] or b"")
        if size >= max_bytes:
            yield pd.DataFrame(held).astype({"refers_to": "Int64"})
            held, size = [], 0
    if held:
        yield pd.DataFrame(held).astype({"refers_to": "Int64"})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the crawled pages, read the archives back and report every page's record."""
    folder = new_work_dir(spark, "web-archive")
    archives = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(archives, folder).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
