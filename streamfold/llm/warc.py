"""Web archives (WARC 1.1): pages written as records, and records read back whole.

A payload that several pages share is stored once; the others revisit it. Payloads are sent in HTTP's
chunked framing, and a record over a set length goes on in continuation records. The
reader groups those by the record they continue, puts them in order, checks the
total length and undoes the framing.

Spark's text writer and reader move the bytes, so archives can lie in any store that Spark
reaches and a long file is never held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import short_batches, text_slices, written

VERSION = "WARC/1.1\r\n"
# Bytes of a record's block; what is longer goes on in the next record.
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
# Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
_MARK = re.compile(rb"WARC/1\.")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing, with a cut in whatever looks like the start of a record."""
    cuts = sorted({*range(0, len(payload), size), *(m.start() + 4 for m in _MARK.finditer(payload)), len(payload)})
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ``ValueError`` where the framing breaks off."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        at = end + 2
        if size == 0:
            return b"".join(parts)
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk isn't as long as it says")
        parts.append(framed[at:at + size])
        at += size + 2


def _line(value: str) -> str:
    """A header value that ends no line and starts no record."""
    return value.replace("\r", "%0D").replace("\n", "%0A").replace("WARC/1.", "WARC%2F1.")


def _record(kind: str, record_id: str, block: bytes, **more: object) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **{k.replace("_", "-"): v for k, v in more.items() if v is not None},
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return (VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block


def page_records(page: str | None, original: str | None, url: str | None, date: str, payload: bytes, digest: str,
                 segment: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The archive records of one page; with ``original``, a revisit of the page of that id."""
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    name = record_id(page, digest)
    about = {"WARC_Date": date, "WARC_Target_URI": None if url is None else _line(url), "WARC_Payload_Digest": f"sha256:{digest}"}
    if original is not None:
        yield _record("revisit", name, f"{head}Content-Length: {len(payload)}\r\n\r\n".encode(), **about,
                      WARC_Profile=_REVISIT, WARC_Refers_To=f"<{record_id(original, digest)}>")
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment:
        yield _record("response", name, block, **about)
        return
    yield _record("response", name, block[:segment], **about, WARC_Segment_Number=1)
    starts = range(segment, len(block), segment)
    for number, at in enumerate(starts, 2):
        yield _record("continuation", f"{name}:{number}", block[at:at + segment], WARC_Date=date, WARC_Segment_Origin_ID=f"<{name}>",
                      WARC_Segment_Number=number, WARC_Segment_Total_Length=len(block) if at == starts[-1] else None)


def record_id(page: str | None, digest: str) -> str:
    """A page's record id: its own id, percent-encoded, and the start of its payload's digest."""
    return f"urn:page:{quote(page or '', safe='')}:{digest[:16]}"


def page_of(name: Column) -> Column:
    """The page id in a record id, as text; null if there is none."""
    return F.url_decode(F.nullif(F.split_part(name, F.lit(":"), F.lit(3)), F.lit("")))


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT_BYTES, min_shared: int = MIN_SHARED_BYTES,
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write a record of every page to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of ``min_shared`` bytes or more, the one with the smallest id is stored as a response
    and the others as revisits of it. Null payloads are empty. Repeated rows each
    get their record. In a URL, line ends and ``WARC/1.`` are percent-encoded.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = short_batches(pages).select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("text"),
                                       F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.length("text") >= min_shared).groupBy("digest")
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").select("digest", "first"))
    # Written first, so that its size decides on the join and pages only move if many payloads are shared.
    marked = rows.join(written(shared, "shared-payloads"), "digest", "left").select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") != F.col("first"), F.col("first")).cast("string").alias("original"),
        "url", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "text", "digest")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [r for page in zip(*(c.to_pylist() for c in part.columns)) for r in page_records(*page, segment)]
            yield pa.record_batch([pa.array(found, pa.binary())], ["record"])

    (marked.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _name(value: str | None) -> str | None:
    return value and value.strip("<>")


_COLUMNS = "record_id string, record_type string, refers_to string, url string, payload binary, payload_bytes long, payload_digest string, problem string"
_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("problem", pa.string())])


def read_record(fields: dict[str, str], block: bytes, problem: str | None = None) -> tuple:
    """A whole record's row from its header fields and its block."""
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    payload, size = None, None
    head, _, body = block.partition(b"\r\n\r\n")
    about = _fields(head)
    if fields["warc-type"] == "revisit":
        size = int(about["content-length"]) if about.get("content-length", "").isdigit() else None
    elif not problem:
        try:
            payload = unchunked(body) if about.get("transfer-encoding", "").lower() == "chunked" else body
            size, found = len(payload), hashlib.sha256(payload).hexdigest()
            if digest and len(digest) == 64 and digest != found:
                problem = "the payload has another digest"
            digest = found
        except ValueError:
            problem = "the chunked framing is broken"
    return (_name(fields.get("warc-record-id")), fields["warc-type"], _name(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
            payload, size, digest, problem)


def join_segments(segments: list[tuple[int, dict[str, str], bytes]]) -> Iterator[tuple]:
    """The rows of the records that ``segments`` make up: parts of one record by number, each as often as it was written."""
    firsts = [fields for number, fields, _ in segments if number == 1]
    parts = {number: (fields, block) for number, fields, block in segments}
    block, total = b"".join(parts[n][1] for n in sorted(parts)), parts[max(parts)][0].get("warc-segment-total-length")
    problem = None
    if sorted(parts) != list(range(1, len(parts) + 1)) or total is None:
        problem = "a segment is missing"
    elif int(total) != len(block):
        problem = f"the segments have {len(block)} bytes instead of {total}"
    for fields in firsts or [{"warc-type": "response", "warc-record-id": parts[max(parts)][0]["warc-segment-origin-id"]}]:
        yield read_record(fields, block, problem)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit in the archives at ``path``, continued ones put together.

    Per record: ``record_id``, ``record_type``, ``refers_to`` (the record it revisits), ``url``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` (SHA-256, lower-case hex), of the full payload. Where segments or bytes are missing, ``problem`` says what is
    wrong and the payload is null. Other kinds of records are passed over.
    """
    raw = short_batches(spark.read.option("lineSep", VERSION).text(path)).select(F.col("value").cast("binary").alias("text"))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[dict[str, str], bytes, str | None]]]:
        for part in text_slices(batches):
            found = []
            for record in filter(None, part["text"].to_pylist()):
                head, _, rest = record.partition(b"\r\n\r\n")
                fields = _fields(head)
                if fields.get("warc-type") in ("response", "revisit", "continuation"):
                    block = rest[:int(fields.get("content-length", 0))]
                    found.append((fields, block, None if len(block) == int(fields.get("content-length", 0)) else "the record is cut off"))
            yield found

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in parsed(batches):
            yield _rows(read_record(*r) for r in found if "warc-segment-number" not in r[0])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in parsed(batches):
            cut = [(f, b) for f, b, _ in found if "warc-segment-number" in f]
            yield pa.record_batch(
                [pa.array([_name(f.get("warc-segment-origin-id", f["warc-record-id"])) for f, _ in cut], pa.string()),
                 pa.array([int(f["warc-segment-number"]) for f, _ in cut], pa.int32()),
                 pa.array([list(f.items()) for f, _ in cut], pa.map_(pa.string(), pa.string())), pa.array([b for _, b in cut], pa.binary())],
                ["origin", "number", "fields", "text"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for part in text_slices(batches):
            done: list[tuple] = []
            for origin, number, fields, block in zip(*(part[c].to_pylist() for c in ("origin", "number", "fields", "text"))):
                if origin != current and held:
                    done += join_segments(held)
                    held = []
                current = origin
                held.append((number, dict(fields), block))
            yield _rows(done)
        if held:
            yield _rows(join_segments(held))

    # Few records are continued. Only those, found by a header's name, are parsed again and moved.
    parts = raw.where(F.col("text").cast("string").contains("WARC-Segment-Number")).mapInArrow(
        segments, "origin string, number int, fields map<string, string>, text binary")
    return raw.mapInArrow(whole, _COLUMNS).unionByName(
        parts.repartition("origin").sortWithinPartitions("origin", "number").mapInArrow(joined, _COLUMNS))


def _rows(rows: Iterator[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_SCHEMA)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)
