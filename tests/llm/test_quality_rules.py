"""Quality rules on odd texts, and that they import without a session."""

from __future__ import annotations

from pitreport.llm.quality_rules import apply_rules


def test_odd_texts(spark):
    texts = [None, "", " \n", "a b", " ".join(f"w{i}" for i in range(60)), "a b c " * 40, "x$ y\nx$ y\n\n"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: tuple(r)[1:8] for r in apply_rules(docs, labels).collect()}
    assert got == {
        **{i: (0, 0, 0, 0, 0, True, False) for i in range(3)},
        3: (2, 2, 0, 0, 0, True, False),
        4: (60, 170, 0, 0, 0, False, True),
        5: (120, 120, 0, 0, 120, True, False),
        6: (4, 6, 2, 1, 0, True, False),
    }
