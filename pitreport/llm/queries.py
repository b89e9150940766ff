"""The operators applied to a folder of tables, with production parameters.

Every function takes (spark, folder) and returns one row per row of the table
it works on.  Folders hold one Parquet dataset per table, ``documents.parquet``
and so on.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitreport.llm.byte_pairs import decode_documents, encode_documents, rank_file
from pitreport.llm.decontamination import benchmark_hits
from pitreport.llm.jaccard_join import similar_documents
from pitreport.llm.language_model import score_documents
from pitreport.llm.license_scan import scan_licenses
from pitreport.llm.personal_data import KINDS, find_personal_data, spans_text
from pitreport.llm.piece_encoding import decode_pieces, encode_pieces, model_file
from pitreport.llm.quality_classifier import quality_scores
from pitreport.llm.quality_rules import apply_rules
from pitreport.llm.spelling import spelling_forms
from pitreport.llm.storage import new_folder, stored
from pitreport.llm.token_files import checksums, read_token_files, token_ids, write_token_files
from pitreport.llm.warc import read_archives, write_archives
from pitreport.llm.whitening import whiten
from pitreport.sources.read import source_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, name))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents sharing at least 90 % of their three-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of benchmark items, ten words long or a whole shorter item."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"), size=10)
    ranges = F.sequence(F.lit(0), F.size("hits") - 2, F.lit(2))
    n_hit = F.aggregate(ranges, F.lit(0).cast("long"), lambda n, i: n + F.get("hits", i + 1) - F.get("hits", i))
    return hits.select(
        "doc_id",
        "n_words",
        F.when(F.size("hits") > 0, n_hit).otherwise(0).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept by importance resampling towards documents labelled good."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to seekable archives and read back from them."""
    index = write_archives(table(spark, folder, "pages"), new_folder(spark, "archives"))
    return read_archives(index).drop("payload")


def token_file_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place and checksum in Huffman-coded token files, read back from them.

    ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR).
    """
    text = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    tokens = stored(token_ids(table(spark, folder, "documents"), text, end_id=2), "token-ids")
    return checksums(read_token_files(write_token_files(tokens, new_folder(spark, "token-files"))))


def rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept by quality rules whose cutoffs rarely reject good documents."""
    return apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or quote."""
    found = scan_licenses(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "spans")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS[:4])]
    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token ids, and its text decoded from them, as checksums."""
    ranks = rank_file(tokenizers)
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by the three-word n-grams of all others."""
    return score_documents(table(spark, folder, "documents"), order=3)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's values along the 16 strongest components, scaled to equal variance."""
    return whiten(table(spark, folder, "embeddings"), components=16)


def piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and its text decoded from them, as checksums."""
    model = model_file(tokenizers)
    decoded = decode_pieces(encode_pieces(table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the more common words that they are probably misspelt from."""
    return spelling_forms(table(spark, folder, "documents"))
