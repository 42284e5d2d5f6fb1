"""WARC records in ZIP archives, read in place.

An archive stores, uncompressed, a member of WARC records (each compressed on its own)
and a member that lists where each record lies. A reader finds both from the central
directory at the archive's end and then reads single records by their byte range.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.common import ship_package, small_batches

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A task begins a new archive after so many bytes of records.
ARCHIVE_BYTES = 64 << 20
#: Payloads from this size on are stored once and revisited by later copies.
LEAST_SHARED = 100
ID = "urn:page:"
SCHEMA = ("id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC response, or without its payload a revisit of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if page is None else page}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{ID}{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one WARC record; a response's digest and size are taken from its payload."""
    def fields(lines: bytes) -> dict:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)

    def page(name: str | None) -> int | None:
        value = (name or "")[1 + len(ID):-1]
        return int(value) if value else None

    head, rest = data.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    found = {"id": page(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
             "refers_to": page(warc.get("WARC-Refers-To")), "payload_bytes": int(fields(http)["Content-Length"]),
             "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha256:"), "payload": None}
    if found["record_type"] == "response":
        if found["payload_digest"] != hashlib.sha256(payload).hexdigest():
            raise ValueError(f"record {found['id']} doesn't match its digest")
        found |= {"payload": payload, "payload_bytes": len(payload)}
    return found


class ZipArchive:
    """The stored members of a ZIP file, read by byte range. ZIP64 archives included."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        tail_at = max(0, size - 22 - 0xFFFF - 20)
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP archive")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
            at, = struct.unpack_from("<Q", tail, end - 12)
            count, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
        self.members: dict[str, tuple[int, int]] = {}
        directory, at = file.read_at(length, start), 0
        for _ in range(count):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, plain, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            offset, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + names].decode()
            extra, wide = directory[at + 46 + names:at + 46 + names + extras], []
            while len(extra) >= 4:
                kind, size = struct.unpack_from("<HH", extra)
                if kind == 1:
                    wide = list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                extra = extra[4 + size:]
            plain, packed, offset = (wide.pop(0) if v == 0xFFFFFFFF else v for v in (plain, packed, offset))
            if method == 0:
                self.members[name] = offset, packed
            at += 46 + names + extras + comment

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes of a member from ``start`` on, or all of it."""
        offset, size = self.members[name]
        names, extras = struct.unpack("<HH", self.file.read_at(4, offset + 26))
        length = size - start if length is None else min(length, size - start)
        return self.file.read_at(length, offset + 30 + names + extras + start)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write a record per page into archives under ``folder``; returns their names as ``file``.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the page with the smallest id
    keeps the payload and the others revisit it. A null payload counts as empty. The
    list of archives is stored as ``archives.parquet``; it names each page once, also
    when a lost task was run again. All executors must reach ``folder``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    target, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    target.create_dir(root, recursive=True)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    first = (rows.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").select(
        "id", "url", "html", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for part in small_batches(batch) for row in part.to_pylist())
        row = next(parts, None)
        while row:
            name, places, at = f"{uuid.uuid4().hex}.zip", [], 0
            with target.open_output_stream(f"{root}/{name}") as stream, zipfile.ZipFile(stream, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row and at < ARCHIVE_BYTES:
                        data = gzip.compress(record(row["id"], row["url"], row["html"].encode("utf-8", "replace"),
                                                    row["digest"], row["refers_to"]), 1)
                        member.write(data)
                        places.append(json.dumps({"id": row["id"], "offset": at, "length": len(data)}))
                        at, row = at + len(data), next(parts, None)
                archive.writestr(INDEX, "\n".join(places))
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(places)]})

    rows.mapInArrow(write, "file string, records long").write.parquet(f"{folder}/archives.parquet")
    return spark.read.parquet(f"{folder}/archives.parquet")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives listed under ``folder``, by ``SCHEMA``.

    ``payload`` is null for revisits; their digest and size are those of the payload
    that they revisit.
    """
    ship_package(spark)
    source, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            with source.open_input_file(f"{root}/{name}") as file:
                archive, found, size = ZipArchive(file), [], 0
                places = archive.read(INDEX).decode().splitlines()
                for k, place in enumerate(map(json.loads, places), 1):
                    data = gzip.decompress(archive.read(RECORDS, place["offset"], place["length"]))
                    found.append(parse_record(data))
                    size += len(data)
                    if size > 8 << 20 or k == len(places):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([f[n] for f in found], t) for n, t in zip(names, types, strict=True)], names)
                        found, size = [], 0

    archives = spark.read.parquet(f"{folder}/archives.parquet")
    return archives.select("file").repartition(max(1, archives.count()), "file").mapInArrow(read, SCHEMA)
