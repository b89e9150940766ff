"""Web archives as seekable Zstandard bundles.

Pages become WARC records, grouped into Zstandard frames that decompress on
their own.  Each bundle ends with the seek table of the seekable Zstandard
format, so any frame is found without reading those before it; ordinary
tools decompress a bundle as one ``.warc`` file.  An index maps each page to
its bundle, frame and offset within the frame.  A page whose payload repeats
that of a page with a smaller id is stored as a *revisit* of it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.llm.storage import file_system, new_file, spread, stored
from pitreport.operators.sizing import broadcast_if_small

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 29
MIN_REVISIT_BYTES = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, start int, length int"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) into bundles under ``folder``; return the index.

    Payloads are the html in UTF-8 (null: empty).  Equal payloads of at least
    100 bytes are stored once, with the smallest page id; rows repeated with
    that id are stored again.  A null id can only revisit.  Only bundles that
    the index names are complete.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce(F.col("url"), F.lit("")).alias("url"), F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first")
    )
    placed = rows.join(broadcast_if_small(stored(repeated, "repeated-payloads")), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(placed.mapInArrow(partial(_write, folder=folder, date=stamp), INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read from their bundles frame by frame.

    ``payload`` is null for revisits; their size and digest come from the record.
    """
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("records"))
    return spread(stored(frames, "archive-frames"), 16).mapInArrow(_read, RECORD)


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {re.sub(r'[^!-~]', lambda m: ''.join(f'%{b:02X}' for b in m[0].encode()), url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The page of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame with the compressed and plain size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


@lru_cache(maxsize=64)
def frame_places(bundle: str) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the bundle's seek table."""
    store, path = file_system(bundle)
    with store.open_input_file(path) as file:
        size = file.size()
        n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        sizes = [x for x, _ in struct.iter_unpack("<II", file.read_at(8 * n, size - 9 - 8 * n))]
    places, at = [], 0
    for x in sizes:
        places.append((at, x))
        at += x
    return places


def _write(batches, folder: str, date: str):
    pages = (row for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist())
    page = next(pages, None)
    while page:
        index, frames, plain, written = [], [], bytearray(), 0
        with new_file(folder, ".warc.zst") as (bundle, out):
            while page and written < BUNDLE_BYTES:
                data = record(page["page_id"], page["url"], page["payload"], page["digest"], page["refers_to"], date)
                index.append({"page_id": page["page_id"], "bundle": bundle, "frame": len(frames), "start": len(plain), "length": len(data)})
                plain += data
                page = next(pages, None)
                if len(plain) >= FRAME_BYTES or not page:
                    packed = zstandard.ZstdCompressor(level=3).compress(bytes(plain))
                    out.write(packed)
                    frames.append((len(packed), len(plain)))
                    written += len(packed)
                    plain.clear()
            out.write(seek_table(frames))
        for i in range(0, len(index), 10_000):
            yield pa.RecordBatch.from_pylist(index[i : i + 10_000], _schema(INDEX))


def _read(batches):
    for batch in batches:
        for row in batch.to_pylist():
            offset, size = frame_places(row["bundle"])[row["frame"]]
            store, path = file_system(row["bundle"])
            with store.open_input_file(path) as file:
                plain = zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))
            found = [parse(plain[r["start"] : r["start"] + r["length"]]) for r in row["records"]]
            yield pa.RecordBatch.from_pylist(found, _schema(RECORD))


def _schema(text: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in text.split(", "))])
