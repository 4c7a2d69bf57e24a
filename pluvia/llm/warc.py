"""Web archives as seekable Zstandard bundles.

A bundle is one file: WARC records in frames that can be read alone, a frame with the
place of every record (its frame, and its offset and length there), and the seek table
of the frames, as the seekable format has it.  Any Zstandard reader gives the plain WARC
file; a reader that knows the seek table opens one record by reading one frame.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.storage import read_binary_files, write_binary_files

SKIPPABLE, SEEK_TABLE = 0x184D2A50, 0x184D2A5E  # magic numbers of frames that other readers skip
ENDING = struct.pack("<I", 0x8F92EAB1)  # the last bytes of a seek table, and so of a bundle
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def record_bytes(page_id, url, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written by ``record_bytes``; the payload of a revisit is None."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": None if revisit else payload,
    }


class Bundle:
    """Collects records into frames of about ``frame_bytes`` and makes the bundle's bytes."""

    def __init__(self, frame_bytes: int):
        from zstandard import ZstdCompressor

        self.compress, self.frame_bytes = ZstdCompressor(level=3).compress, frame_bytes
        self.frames: list[tuple[bytes, int]] = []
        self.open, self.filled, self.size = [], 0, 0
        self.places: list[tuple[int | None, int, int, int]] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append((page_id, len(self.frames), self.filled, len(record)))
        self.open.append(record)
        self.filled += len(record)
        self.size += len(record)
        if self.filled >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append((self.compress(b"".join(self.open)), self.filled))
            self.open, self.filled = [], 0

    def to_bytes(self) -> bytes:
        """The whole file but for its last four bytes, ``ENDING``."""
        self.close_frame()
        table = pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("page_id", "frame", "offset", "length"), zip(*self.places))})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        places = sink.getvalue().to_pybytes()
        frames = [*self.frames, (struct.pack("<II", SKIPPABLE, len(places)) + places, 0)]
        entries = b"".join(struct.pack("<II", len(data), size) for data, size in frames)
        end = struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IB", len(frames), 0)
        return b"".join(data for data, _ in frames) + end


class BundleReader:
    """Reads records from a bundle's bytes, one frame at a time."""

    def __init__(self, data: memoryview):
        from zstandard import ZstdDecompressor

        self.decompress = ZstdDecompressor().decompress
        if data[-4:] != ENDING:
            raise ValueError("not a seekable bundle")
        (n,) = struct.unpack_from("<I", data, len(data) - 9)
        sizes = list(struct.iter_unpack("<II", data[len(data) - 9 - 8 * n : len(data) - 9]))
        self.data, self.frames, at = data, [], 0
        for packed, size in sizes:
            self.frames.append((at, at + packed, size))
            at += packed
        start, stop, _ = self.frames.pop()
        self.places = pa.ipc.open_stream(pa.py_buffer(data[start + 8 : stop])).read_all()

    def frame(self, number: int) -> bytes:
        start, stop, size = self.frames[number]
        return self.decompress(self.data[start:stop], max_output_size=size)

    def record(self, row: int) -> bytes:
        """One record by its place in the list, reading its frame only."""
        _, number, offset, length = (c[row].as_py() for c in self.places.columns)
        return self.frame(number)[offset : offset + length]

    def records(self) -> Iterator[bytes]:
        last, content = -1, b""
        for number, offset, length in zip(*(self.places.column(c).to_pylist() for c in ("frame", "offset", "length"))):
            if number != last:
                last, content = number, self.frame(number)
            yield content[offset : offset + length]


def write_archive(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_bytes: int = 100,
    frame_bytes: int = 262_144,
    bundle_bytes: int = 33_554_432,
) -> None:
    """Write one record for each page to bundles in the new folder ``path``.

    The payload is the page in UTF-8; null counts as empty.  Of pages with equal payloads of
    at least ``revisit_bytes``, the one with the smallest id is a response and the others are
    revisits that refer to it; all smaller pages are responses.  Rows that repeat the smallest
    id are responses too, and pages without an id can only be revisits of others or responses.
    Other columns are ignored.  ``date`` is the capture time of all records.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha2("html", 256)})
    groups = rows.filter(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(groups.filter("n > 1").select("digest", "first"), "digest", "left")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = rows.select("page_id", "url", "html", "size", "digest", refers_to.alias("refers_to"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda b: pa.RecordBatch.from_arrays([pa.array([b.to_bytes()], pa.binary())], names=["content"])
        held = Bundle(frame_bytes)
        for batch in batches:
            for page_id, url, html, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                held.add(page_id, record_bytes(page_id, url, html.encode("utf-8"), size, digest, refers_to, date))
                if held.size >= bundle_bytes:
                    yield out(held)
                    held = Bundle(frame_bytes)
        if held.size:
            yield out(held)

    write_binary_files(rows.mapInArrow(bundle, "content binary"), "content", ENDING, path)


RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the bundles in a folder, with their payloads (null for revisits)."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in BundleReader(memoryview(content.as_buffer()).cast("B")).records():
                    rows.append(parse_record(record))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read_binary_files(spark, path).select("content").mapInArrow(read, RECORD)
