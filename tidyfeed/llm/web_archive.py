"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table at the end of a
bundle says where each frame lies, and an index maps a record's id to its bundle, its frame
and its place in the frame, so that reading a record decompresses one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import unquote, urlparse

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm.staging import read_table, small_side, staged
from tidyfeed.workspace import new_run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: One task reads about so many bytes of records.
READ_BYTES = 64 << 20
#: Numbers of the seekable Zstandard format: the skippable frame's magic number and the footer's.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_COLUMNS = "page_id long, bundle string, frame int, offset long, length long"


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that every executor reaches."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), unquote(urlparse(uri).path)
    return fs.FileSystem.from_uri(uri)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the headers of its response, not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "urn:unknown"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed_record(record: bytes) -> tuple[dict[str, str], bytes, int]:
    """A record's header fields, its payload, and the payload's length as the response gave it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, payload, int(http.rpartition(b"Content-Length: ")[2])


class BundleWriter:
    """Writes one bundle; a retried task writes another file, and only the finished one is indexed."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = store_of(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written = 0

    def add(self, frame: bytes) -> int:
        packed = zstandard.ZstdCompressor().compress(frame)
        self.file.write(packed)
        self.frames.append((len(packed), len(frame)))
        self.written += len(packed)
        return len(self.frames) - 1

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        store, path = store_of(path)
        self.file = store.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", self.file.read_at(8 * count, size - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, plain in zip(sizes[::2], sizes[1::2], strict=True):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def write_bundles(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Index rows of the records that this task packed."""
    bundle: BundleWriter | None = None
    frame, places = [], []

    def packed(writer: BundleWriter) -> pa.RecordBatch:
        number = writer.add(b"".join(frame))
        offset, rows = 0, []
        for page_id, record in zip(places, frame, strict=True):
            rows.append({"page_id": page_id, "bundle": writer.path, "frame": number, "offset": offset, "length": len(record)})
            offset += len(record)
        frame.clear()
        places.clear()
        return pa.RecordBatch.from_pylist(rows, schema=INDEX_SCHEMA)

    size = 0
    for batch in batches:
        for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
            bundle = bundle or BundleWriter(folder)
            payload = (html.as_py() or "").encode()
            frame.append(warc_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
            places.append(page_id.as_py())
            size += len(frame[-1])
            if size >= FRAME_BYTES:
                yield packed(bundle)
                size = 0
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
    if frame:
        last = packed(bundle)
        bundle.close()
        yield last
    elif bundle:
        bundle.close()


INDEX_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]
)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; return the index.

    A null html is an empty payload. Of records with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest page_id is a response and the others revisit
    it; rows that repeat a page_id with its payload are alike. A very long page is one record in a
    frame of its own. An empty table gives an empty index.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    equal = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
    copied = equal.agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = pages.join(small_side(copied), "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = joined.select("page_id", "url", "html", refers_to.alias("refers_to"))
    return staged(records.mapInArrow(lambda rows: write_bundles(rows, folder, date), INDEX_COLUMNS), "archive-index")


def read_records(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the indexed records say, checking each response's payload against its digest."""
    bundle, path = None, None
    for batch in rows:
        found = []
        for (name, number), places in groupby(batch.to_pylist(), lambda r: (r["bundle"], r["frame"])):
            if name != path:
                bundle, path = BundleReader(name), name
            frame = bundle.frame(number)
            for place in places:
                fields, payload, n_bytes = parsed_record(frame[place["offset"] : place["offset"] + place["length"]])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                kind = fields["WARC-Type"]
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{fields['WARC-Record-ID']} in {name} does not match its digest")
                refers_to = re.search(r"\d+", fields.get("WARC-Refers-To", ""))
                page_id = re.search(r"-?\d+", fields["WARC-Record-ID"])
                found.append(
                    {
                        "page_id": int(page_id[0]) if page_id else None,
                        "payload_bytes": n_bytes,
                        "payload_digest": digest,
                        "record_type": kind,
                        "refers_to": int(refers_to[0]) if refers_to else None,
                        "url": fields["WARC-Target-URI"],
                        "html": payload.decode() if kind == "response" else None,
                    }
                )
                if len(found) == 256:
                    yield pa.RecordBatch.from_pylist(found, schema=RECORD_SCHEMA)
                    found = []
        yield pa.RecordBatch.from_pylist(found, schema=RECORD_SCHEMA)


RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("html", pa.string()),
    ]
)
RECORD_COLUMNS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
)


def read_archive(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each frame decompressed once; revisits have no html of their own.

    The index is tiny beside the archives, so the number of reading tasks follows the archives' bytes.
    """
    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, n_bytes // READ_BYTES + 1)
    by_frame = index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return by_frame.mapInArrow(read_records, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC bundles in the shared folder and read back from there."""
    index = write_archive(read_table(spark, data_dir, "pages"), new_run_dir(spark, "archive"))
    return read_archive(index).drop("url", "html")
