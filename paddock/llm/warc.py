"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that salvages.

Every record is a gzip member of its own. Where a member, a header or a checksum is
damaged, the reader looks for the next place at which a valid record starts, goes on
there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, open_folder, spread

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    fault: str | None = None  # set for a gap, which has no headers


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": str(len(block))}).items()]
    data = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the record at the start of ``data``; ValueError if it is not valid."""
    head = data.find(b"\r\n\r\n")
    if not data.startswith(VERSION) or head < 0:
        raise ValueError("no record header")
    headers = {}
    for line in data[:head].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("bad header line")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = head + 4 + int(headers["content-length"])
    block = data[head + 4:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record cut short")
    if headers.get("warc-block-digest", "").startswith("sha1:") and headers["warc-block-digest"][5:] != base32_sha1(block):
        raise ValueError("block digest differs")
    return headers, block, end + 4


class _Window:
    """A stream's bytes from some offset on, read as they are needed."""

    def __init__(self, stream):
        self.stream, self.data, self.at, self.ended = stream, bytearray(), 0, False

    def more(self) -> bool:
        chunk = b"" if self.ended else self.stream.read(CHUNK)
        self.ended = not chunk
        self.data += chunk
        return bool(chunk)

    def skip(self, n: int) -> None:
        del self.data[:n]
        self.at += n


def _member(window: _Window) -> tuple[bytes, int]:
    """The contents and length of the gzip member at the start of the window, with its checksum verified."""
    unpacker, out, at = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof:
        if at == len(window.data) and not window.more():
            raise ValueError("member cut short")
        try:
            out.append(unpacker.decompress(bytes(window.data[at:at + CHUNK])))
        except zlib.error as error:
            raise ValueError(f"bad member: {error}") from None
        if len(out) == 1 and out[0] and not out[0].startswith(VERSION[:len(out[0])]):
            raise ValueError("no record header")
        at = min(len(window.data), at + CHUNK)
    return b"".join(out), at - len(unpacker.unused_data)


def _plain(window: _Window) -> tuple[dict[str, str], bytes, int]:
    """The uncompressed record at the start of the window."""
    while (head := window.data.find(b"\r\n\r\n")) < 0 and len(window.data) < CHUNK and window.more():
        pass
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", window.data[:max(head, 0)])
    while length and len(window.data) < head + 8 + int(length[1]) and window.more():
        pass
    return _parse(bytes(window.data[:head + 8 + int(length[1])] if length else window.data[:CHUNK]))


def read_records(stream) -> Iterator[Record]:
    """All valid records of a WARC stream, compressed or not, and the damaged gaps between them, in order."""
    window, gap, fault = _Window(stream), None, ""
    while window.data or window.more():
        while len(window.data) < 16 and window.more():
            pass
        try:
            if window.data.startswith(MEMBER):
                data, length = _member(window)
                headers, block, used = _parse(data)
                if used != len(data):
                    raise ValueError("more than one record in a member")
            elif window.data.startswith(VERSION):
                headers, block, length = _plain(window)
            else:
                raise ValueError("no member or version line")
        except ValueError as error:
            if gap is None:
                gap, fault = window.at, str(error)
            at = -1
            while at < 0:
                found = [x for x in (window.data.find(MEMBER, 1), window.data.find(VERSION, 1)) if x > 0]
                at = min(found, default=-1)
                if at < 0:
                    window.skip(max(0, len(window.data) - len(VERSION)))
                    if not window.more():
                        window.skip(len(window.data))
                        break
            if at > 0:
                window.skip(at)
            continue
        if gap is not None:
            yield Record(gap, window.at, fault=fault)
            gap = None
        yield Record(window.at, window.at + length, headers, block)
        window.skip(length)
    if gap is not None:
        yield Record(gap, window.at, fault=fault)


def _http(payload_length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_length}\r\n\r\n".encode()


def page_record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, now: str) -> bytes:
    """A page's record: its payload, or for a ``refers_to`` only the headers that came with it."""
    digest, head = base32_sha1(html), _http(len(html))
    block = head if refers_to is not None else head + html
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": now, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
    }
    if url:
        headers["WARC-Target-URI"] = re.sub(r"\s", "%20", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return record_bytes(headers, block)


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives under ``folder``; one row for each.

    Of pages with equal payloads of at least ``min_revisit`` bytes, those with the largest ``page_id``
    are stored in full and the others refer to it. Files of failed attempts may remain but have no row.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    scratch = Scratch(pages.sparkSession, "payloads")
    equal = scratch.keep("equal", keyed.where(F.length("html") >= min_revisit).groupBy("digest")
                         .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"))
    marked = keyed.join(equal, "digest", "left").select(
        "page_id", "url", "html", F.when(F.coalesce(F.col("page_id") < F.col("last"), F.col("last").isNotNull() & F.col("page_id").isNull()), F.col("last")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        out, size, name, now = None, 0, "", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    if out is None:
                        name, size = f"{path}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz", 0
                        out = files.open_output_stream(name, compression=None)
                    data = page_record(*row, now)
                    out.write(data)
                    size += len(data)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size]})
                        out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [size]})

    return marked.mapInArrow(write, "path string, bytes long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records and gaps of the archives listed under ``path``.

    A record has its headers (names in lower case) and ``payload``, without HTTP headers and null for
    revisits; a gap has a ``fault`` instead. ``start`` and ``end`` are the bytes it takes in the archive.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(folder)[0]
        schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fault", pa.string()),
                            ("headers", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for path in (x for b in batches for x in b.column("path").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for x in read_records(stream):
                    head, payload, length = b"", x.block, len(x.block)
                    if x.headers.get("content-type", "").startswith("application/http"):
                        head, _, payload = x.block.partition(b"\r\n\r\n")
                        said = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
                        length = int(said[1]) if said else len(payload)
                    revisit = x.headers.get("warc-type") == "revisit"
                    rows.append({"path": path, "start": x.start, "end": x.end, "fault": x.fault, "headers": list(x.headers.items()),
                                 "payload_bytes": None if x.fault else length, "payload": None if revisit or x.fault else payload})
                    held += len(payload)
                    if held > 4 * CHUNK or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(archives.select("path")).mapInArrow(
        read, "path string, start long, end long, fault string, headers map<string,string>, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold.

    Null html is an empty payload. Pages that share the largest id of equal payloads are all stored in full.
    Bytes that can't be read back fail the job, since it has written them itself.
    """
    folder = Scratch(spark, "archives").folder("warc")
    archives = Scratch(spark, "archive-list").keep("list", write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder))
    page = lambda name: F.try_to_number(F.regexp_extract(F.col("headers")[name], "^<urn:page:(-?[0-9]+)>$", 1), F.lit("S9999999999999999999")).cast("long")
    sound = F.when(F.col("fault").isNull(), True).otherwise(F.raise_error(F.format_string("%s, bytes %d to %d: %s", "path", "start", "end", "fault")).cast("boolean"))
    return read_archives(archives, folder).where(sound).select(
        page("warc-record-id").alias("page_id"), "payload_bytes",
        F.expr("substring(headers['warc-payload-digest'], 6)").alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"))
