"""All cleaning stages together, and the quality classifier, on invented texts."""

from __future__ import annotations

import random

from corpus_pipeline import run
from pitreport.llm.byte_pairs import decode_documents, rank_file
from pitreport.llm.quality_classifier import keep_good


def text(rnd: random.Random, stem: str, size: int = 120) -> str:
    return " ".join(f"{stem}{rnd.randrange(400)}" for _ in range(size))


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    rnd = random.Random(5)
    rows = {i: text(rnd, "w") for i in range(20)}
    passage = text(rnd, "b", 30)
    rows[30] = rows[3]
    rows[31] = rows[4] + " another end"
    rows[32] = f"{text(rnd, 'w')} {passage} {text(rnd, 'w')}"
    rows[33] = f"{text(rnd, 'w')} write to made.up@example.org today"  # an address made up for the test
    rows[34], rows[35] = None, ""
    spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    got = {r.doc_id: bytes(r.bytes).decode() for r in decode_documents(run(spark, str(tmp_path)), rank_file()).collect()}
    assert got.keys() == rows.keys() - {30, 31, 32}
    assert all(got[i] == rows[i] for i in range(20))
    assert "made.up@example.org" not in got[33] and got[33].endswith(" today")
    assert got[34] == got[35] == ""


def test_classifier_keeps_unlabelled_good_documents_and_rejects_bad_ones(spark):
    rnd = random.Random(6)
    rows = [(i, text(rnd, "good" if i % 3 else "junk")) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(450)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in keep_good(docs, labels).collect()}
    good = {i for i in range(450, 900) if i % 3}
    bad = set(range(450, 900)) - good
    assert len(kept & good) >= 0.95 * len(good)
    assert len(kept & bad) <= 0.05 * len(bad)
