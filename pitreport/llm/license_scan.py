"""Licences named or quoted in documents.

A positional index holds the rarest words of each licence notice, rarity
being counted over all documents.  A document's words are looked up in it;
words that stand at the same distances as in the notice point to one start,
and a notice counts as found if enough of them agree and the licence's key
phrase occurs in the text.  A licence may have several notices.  Three plain phrases are located in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitreport.llm.storage import stored

#: Phrases whose every place is reported, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label, notice, and the phrase that must occur for the label to hold.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
]
#: The GNU licences' standard headers, for "any later version" and for one version only.  They differ in few words, so the key phrase spans name and version.
for _label, _name, _version in [("gpl-2", "general", 2), ("gpl-3", "general", 3), ("lgpl-3", "lesser general", 3), ("agpl-3", "affero general", 3)]:
    for _either in ("either ", ""):
        _key = f"gnu {_name} public license as published by the free software foundation {_either}version {_version} of the license"
        NOTICES.append((_label, f"you can redistribute it and or modify it under the terms of the {_key}", _key))
RARE_WORDS = 4


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``places`` and ``base_labels`` of the plain phrases, all ``labels`` and a ``score``.

    Words are runs of digits, letters and other non-ASCII characters, A-Z
    compared as a-z; places count words from 0.  Label lists are sorted.
    ``score`` is 1 for a plain phrase, else the greatest share of a found
    notice's rare words that agree.  Null texts have no words.  Repeated rows
    each get a row.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.concat(F.lit(" "), F.trim(F.translate(text, upper, upper.lower())), F.lit(" "))
    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), plain.alias("plain"))
    places = F.concat(*(_places(F.col("plain"), phrase) for phrase in PHRASES))
    base = F.array_compact(F.array(*(F.when(_has(phrase), F.lit(label)) for phrase, label in PHRASES.items())))
    keys = F.array_compact(F.array(*(F.when(_has(key), F.lit(i)) for i, (_, _, key) in enumerate(NOTICES))))
    facts = rows.select(
        "doc_id", "content", F.when(F.col("plain") == "  ", 0).otherwise(_blanks(F.col("plain")) - 1).cast("long").alias("n_words"),
        places.alias("places"), F.array_sort(base).alias("base_labels"), keys.alias("keys"),
    )
    found = _notices(rows).withColumnsRenamed({"doc_id": "id", "content": "of"})
    joined = facts.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("of")), "left")
    verified = F.filter(F.coalesce("notices", F.array()), lambda x: F.array_contains("keys", x["notice"]))
    joined = joined.withColumn("verified", verified)
    names = F.array(*(F.lit(label) for label, _, _ in NOTICES))
    return joined.select(
        "doc_id", "n_words", "places", "base_labels",
        F.array_sort(F.array_union("base_labels", F.transform("verified", lambda x: F.get(names, x["notice"])))).alias("labels"),
        F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("verified", lambda x: x["share"])), F.lit(0.0))).alias("score"),
    )


def _has(phrase: str) -> Column:
    return F.contains(F.col("plain"), F.lit(f" {phrase} "))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(plain: Column, phrase: str) -> Column:
    """Where the phrase's words stand, as numbers of words before them."""
    first, rest = phrase.split(" ", 1)
    before = F.transform(F.split(plain, f"(?<= ){first} (?={rest} )"), _blanks)
    starts = F.transform(F.slice(before, 1, F.size(before) - 1), lambda _, i: F.aggregate(F.slice(before, 1, i + 1), i - 1, lambda n, x: n + x).cast("long"))
    return F.when(F.contains(plain, F.lit(f" {phrase} ")), starts).otherwise(F.array().cast("array<bigint>"))


def _notices(rows: DataFrame) -> DataFrame:
    """Per document with candidates: ``notices``, the numbers of those whose rare words agree on a start, with the share that does."""
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    known = F.array(*map(F.lit, vocabulary))
    words = rows.select("doc_id", "content", F.split("plain", " ").alias("words"))
    documents = words.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    spark = rows.sparkSession
    postings = spark.createDataFrame([(i, word, at) for i, (_, notice, _) in enumerate(NOTICES) for at, word in enumerate(notice.split())], "notice int, word string, at int")
    rarest = Window.partitionBy("notice").orderBy(F.coalesce("documents", F.lit(0)), "at")
    index = stored(postings.join(documents, "word", "left").withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= RARE_WORDS).select("notice", "word", "at"), "licence-index")
    hits = words.select("doc_id", "content", F.posexplode("words").alias("pos", "word")).join(F.broadcast(index), "word")  # at most RARE_WORDS rows a notice
    starts = hits.groupBy("doc_id", "content", "notice", (F.col("pos") - F.col("at")).alias("start")).agg(F.count_distinct("at").alias("agree"))
    best = starts.groupBy("doc_id", "content", "notice").agg((F.max("agree") / RARE_WORDS).alias("share")).where("share > 0.5")
    return best.groupBy("doc_id", "content").agg(F.collect_list(F.struct("notice", "share")).alias("notices"))
