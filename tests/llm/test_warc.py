"""Archives: round trips, revisits, and reading bundles with other tools."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard

from pitreport.llm import warc
from pitreport.llm.storage import file_system, new_folder

LONG = "<p>" + "é" * 200


def archive(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int, digest int")
    index = warc.write_archives(pages, new_folder(spark, "archives"))
    return index, {(r.page_id, bytes(r.payload) if r.payload is not None else None): r for r in warc.read_archives(index).collect()}


@pytest.mark.parametrize("frame,bundle", [(1 << 20, 1 << 29), (300, 500)])
def test_round_trip(spark, monkeypatch, frame, bundle):
    monkeypatch.setattr(warc, "FRAME_BYTES", frame)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", bundle)
    texts = {1: None, 2: "", 3: "short", 4: "short", 9: LONG, 5: LONG, 7: LONG, 8: "a\r\n\r\nWARC/1.1\r\n" * 20, 10: "x" * 3_000_000}
    _, got = archive(spark, [(i, None if i == 3 else f"http://example.com/ü {i}\n", t, 0, 0) for i, t in texts.items()])
    assert len(got) == len(texts)
    for (page, payload), r in got.items():
        data = (texts[page] or "").encode()
        revisit = page in (7, 9)
        assert payload == (None if revisit else data)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))


def test_null_and_repeated_ids_and_no_pages(spark):
    _, got = archive(spark, [(None, "u", LONG, 0, 0), (4, "u", LONG, 0, 0), (4, "u", LONG, 0, 0)])
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got.values()) == [(0, "revisit", 4), (4, "response", None)]
    assert archive(spark, [])[1] == {}


def test_bundle_is_plain_zstandard(spark):
    index, _ = archive(spark, [(1, "u", "one", 0, 0), (2, "u", "two", 0, 0)])
    for r in index.select("bundle").distinct().collect():
        store, path = file_system(r.bundle)
        with store.open_input_file(path) as file:
            text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n")
