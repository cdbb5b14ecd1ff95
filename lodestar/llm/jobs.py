"""Corpus jobs over the tables of one folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (compression, decontaminate, fingerprint, html_text, language, licenses, mixing,
                          near_dedup, quality, sharding)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def vocabulary_path(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document for an even mix of sources, languages and topics."""
    return mixing.mix_sources(mixing.describe(table(spark, root, "documents")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), width=3, percent=85)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out from learning."""
    docs = table(spark, root, "documents")
    found = language.identify_languages(docs, fold(3) != 1, vocabulary_path())
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, in eight shards of near-equal bytes."""
    return sharding.balanced_shards(table(spark, root, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next document."""
    return fingerprint.fingerprint_edits(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    scores = quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"), fold(5) != 0)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_notices(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the same or other values."""
    return decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document, and whether it passes the word rules and compresses as prose does."""
    return compression.compression_rules(table(spark, root, "documents"))
