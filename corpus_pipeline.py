"""Cleaning a corpus for training, stage by stage.

``run`` reads a folder of tables (``documents`` with the columns doc_id, text
and any others, ``labels`` and ``benchmark``) and applies ``STAGES`` in order.
Each stage takes what its predecessor kept, read back from Parquet, so a lost
executor never repeats an earlier stage.  All but the last return the columns
of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitreport.llm.byte_pairs import encode_documents, rank_file
from pitreport.llm.decontamination import decontaminate
from pitreport.llm.jaccard_join import one_of_each_group
from pitreport.llm.personal_data import redact
from pitreport.llm.quality_classifier import keep_good
from pitreport.llm.queries import table
from pitreport.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    return keep_good(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with ten-word passages of benchmark items."""
    return decontaminate(docs, table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document that passes all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
