"""Output shards: the gene ranges a dataset's results are written in.

A dataset's genes are cut into consecutive ranges of ``batch_size`` by their
position ``gene_ord``; each range is one output file named
``<dataset>_<first>_<last>.csv`` with 1-based, inclusive bounds, the last
range ending at the gene count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import make_names

DEFAULT_BATCH = 100


def assign_shards(expression: DataFrame, batch_size: int = DEFAULT_BATCH,
                  suffix: str = ".csv") -> DataFrame:
    """One row per ``(dataset_id, gene_id)`` of the expression table with its shard.

    A gene's position is its smallest ``gene_ord``; the gene count of a
    dataset bounds its last shard.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    genes = expression.groupBy("dataset_id", "gene_id").agg(F.min("gene_ord").alias("gene_ord"))
    totals = genes.groupBy("dataset_id").agg(F.count("*").alias("_total"))
    b = F.lit(batch_size).cast("long")
    k = F.floor(F.col("gene_ord") / b).cast("long")
    first = k * b + 1
    last = F.least((k + 1) * b, F.col("_total"))
    name = F.concat(F.col("dataset_id"), F.lit("_"), first.cast("string"), F.lit("_"),
                    last.cast("string"), F.lit(suffix))
    return (genes.join(totals, "dataset_id")
            .select("dataset_id", "gene_id", "gene_ord", first.alias("first"),
                    last.alias("last"), make_names(name).alias("shard")))


def shard_manifest(shards: DataFrame) -> DataFrame:
    """One row per non-empty shard: its bounds and how many genes it holds."""
    return shards.groupBy("dataset_id", "shard").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.count("*").alias("n_genes"))
