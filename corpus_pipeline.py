"""From raw documents to a deduplicated, decontaminated, mixed and sharded training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.decontaminate import decontaminated
from lodestar.llm.jobs import table, vocabulary_path
from lodestar.llm.language import fit_languages, predictor
from lodestar.llm.mixing import describe, mix_sources
from lodestar.llm.near_dedup import near_duplicates
from lodestar.llm.scratch import written
from lodestar.llm.sharding import balanced_shards

# From this probability on, the predicted language replaces the given one.
SURE = 0.99


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that no learned language explains; correct ``lang``, or fill it in, by the prediction.

    Texts without letters, null and empty ones included, go as well.  If no
    document has a language there is nothing to judge by, and all are kept.
    """
    model = fit_languages(docs, vocabulary_path())
    if model is None:
        return docs
    predict = predictor(spark, model)
    found = docs.withColumn("_found", predict(F.col("text"))).where("_found.explained")
    sure = F.col("lang").isNull() | (F.col("_found.score") >= SURE)
    return found.withColumn("lang", F.when(sure, F.col("_found.lang_pred")).otherwise(F.col("lang"))).select(
        docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(
        docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for an even mix of sources, languages and topics."""
    chosen = mix_sources(describe(docs)).where("kept").select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi").select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` and ``slot`` of every document, in eight shards of near-equal bytes."""
    return docs.join(balanced_shards(docs, shards=8).select("doc_id", "shard", "slot"), "doc_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written once and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
