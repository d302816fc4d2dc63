"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is a plain ``.warc.zst`` file: records are grouped into frames that
decompress on their own, and the file ends with a seek table that lists every
frame's sizes. The index that writing returns maps each record to its bundle,
frame and place in the frame, so one record costs one frame to read.

Pages with equal payloads are stored once. The one with the largest id is a
``response``; the others are ``revisit`` records that refer to it and keep the
payload's digest and length in their headers. Rows that repeat the largest id
are all responses.

A NULL payload counts as empty. A NULL url is written as empty.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.skew import join_spread
from cellar.session import materialize, scratch_path

INDEX = "page_id long, bundle string, frame int, at long, length long"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, url string, payload binary")

# Frames that one task reads: about as much as a whole bundle holds.
STRETCH = 256

# The seekable format's numbers: skippable frame, and end of the seek table.
_SKIPPABLE, _SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BAD_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder or file that every executor can reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _record(page_id, url: str | None, payload: bytes, digest: str, size: int, refers_to, date: str) -> bytes:
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    uri = _BAD_IN_HEADER.sub(lambda m: f"%{ord(m[0]):02X}", url or "")
    name = "" if page_id is None else page_id
    kind = "response" if refers_to is None else "revisit"
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
        payload = b""
    head.append(f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  least_shared_bytes: int = 0, frame_bytes: int = 1 << 20,
                  bundle_bytes: int = 256 << 20) -> DataFrame:
    """Write (page_id, url, html) rows into bundles under ``folder``; return the record index.

    Payloads shorter than ``least_shared_bytes`` are never shared. A task that
    is run again writes new files, and the index names only those of the
    attempt that counted.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = F.octet_length("payload") >= least_shared_bytes
    first = rows.where(shared).groupBy("sha1").agg(
        F.max("page_id").alias("last_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers = F.when(shared & (F.col("page_id").isNull() | (F.col("page_id") < F.col("last_id"))), F.col("last_id"))
    size = F.octet_length("payload").cast("long").alias("size")
    ready = join_spread(rows, first, "sha1", "n", [F.col("page_id"), F.col("url")]).withColumn("refers_to", refers).select(
        "page_id", "url", "sha1", size, "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            index: list[tuple] = []
            for row in _rows(batch):
                bundle = bundle or Bundle(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                record = _record(row["page_id"], row["url"], row["payload"] or b"", digest, row["size"],
                                 row["refers_to"], date)
                index.append((row["page_id"], bundle.uri, *bundle.add(record), len(record)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            yield _batch(index, ("page_id", "bundle", "frame", "at", "length"),
                         (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))
        if bundle:
            bundle.close()

    return materialize(ready.mapInArrow(write, INDEX))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one by one, without holding a second copy of the batch."""
    for i in range(batch.num_rows):
        yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def _batch(rows: list[tuple], names: tuple, types: tuple) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(names))


class Bundle:
    """A growing bundle file: records gather in a frame, full frames go to the file."""

    def __init__(self, uri: str, frame_bytes: int):
        self.uri, self.frame_bytes, self.written = uri, frame_bytes, 0
        where, path = _open(uri)
        where.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = where.open_output_stream(path, compression=None)
        self.frame, self.size, self.table = [], 0, []
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame that the record goes to, and its offset there."""
        if self.size and self.size + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.table), self.size
        self.frame.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.frame))
        self.file.write(packed)
        self.table.append((len(packed), self.size))
        self.written += len(packed)
        self.frame, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.table)
        footer = struct.pack("<IBI", len(self.table), 0, _SEEK_TABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.file.close()


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(offset, compressed size) of every frame, from the seek table at the end of the file."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEK_TABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = [a for a, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [0]
    for s in sizes:
        starts.append(starts[-1] + s)
    return list(zip(starts, sizes))


def read_record(bundle: str, frame: int, at: int, length: int) -> dict:
    """One record by its place in the index; only its frame is read."""
    where, path = _open(bundle)
    with where.open_input_file(path) as file:
        start, size = frame_places(file)[frame]
        file.seek(start)
        return parse_record(zstandard.ZstdDecompressor().decompress(file.read(size)), at, at + length)


def parse_record(frame: bytes, start: int, end: int) -> dict:
    head, _, block = frame[start:end - 4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    kind = fields["WARC-Type"]
    whole = kind == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole
        else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": kind, "refers_to": number("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"], "payload": payload if whole else None,
    }


def read_bundles(index: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the frames named in the columns ``bundle`` and ``frame``, one frame in memory at a time.

    Each task reads up to ``STRETCH`` frames of one bundle. A revisit's payload is
    NULL. With ``payloads=False`` every payload is NULL.
    """
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, frames in ((u, f) for batch in batches for u, f in zip(*(c.to_pylist() for c in batch.columns))):
            where, path = _open(uri)
            with where.open_input_file(path) as file:
                places = frame_places(file)
                for start, size in (places[f] for f in sorted(frames)):
                    file.seek(start)
                    frame = zstandard.ZstdDecompressor().decompress(file.read(size))
                    records = []
                    at = 0
                    while at < len(frame):
                        head = frame.index(b"\r\n\r\n", at)
                        length = int(frame[frame.rindex(b"Content-Length: ", at, head) + 16:head])
                        end = head + 4 + length + 4
                        records.append(parse_record(frame, at, end))
                        at = end
                    if not payloads:
                        records = [r | {"payload": None} for r in records]
                    names = tuple(records[0]) if records else ()
                    yield _batch([tuple(r.values()) for r in records], names, types)

    stretches = materialize(index.groupBy("bundle", F.floor(F.col("frame") / STRETCH)).agg(
        F.collect_set("frame").alias("frames")).select("bundle", "frames"))
    # With a number of its own, the exchange is not merged into fewer tasks for its few rows.
    return stretches.repartition(max(1, stretches.count())).mapInArrow(read, RECORD)


def archive_report(spark, source_dir: str) -> DataFrame:
    """Archive every page, then report each record as the archives give it back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    index = write_bundles(pages, scratch_path(spark, "warc"))
    return read_bundles(index, payloads=False).drop("payload")
