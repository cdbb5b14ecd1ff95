"""Reports over peak tables: cis/trans counts, trans hotspots, recurrence, distances.

All of them read a peak table (one row per gene annotation) and reduce it
with grouped aggregations; they never touch the score table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _genes_with(cond) -> F.Column:
    return F.countDistinct(F.when(F.coalesce(cond, F.lit(False)), F.col("gene_id")))


def cis_trans_summary(peaks: DataFrame) -> DataFrame:
    """Per dataset: genes, genes with a cis peak, and where the strongest eQTL lies."""
    return peaks.groupBy("dataset_id").agg(
        F.countDistinct("gene_id").alias("n_genes"),
        _genes_with(F.col("local_id").isNotNull()).alias("n_local"),
        _genes_with(F.col("max_id") == F.col("local_id")).alias("n_max_local"),
        _genes_with(F.col("max_id") == F.col("distal_id")).alias("n_max_distal"),
        _genes_with(F.col("max_id").isNull()).alias("n_no_max"))


def distal_hotspots(peaks: DataFrame, bin_width: float = 5.0) -> DataFrame:
    """Genes whose distal peak falls in each genome bin, and their mean distal LOD."""
    taken = (peaks.where(F.col("distal_id").isNotNull())
             .select("dataset_id", "gene_id", "distal_id", "distal_chr", "distal_pos", "distal_lod")
             .distinct())
    return (taken.withColumn("bin", F.floor(F.col("distal_pos") / F.lit(bin_width)).cast("long"))
            .groupBy("dataset_id", "distal_chr", "bin")
            .agg(F.countDistinct("gene_id").alias("n_genes"),
                 F.avg("distal_lod").alias("mean_lod")))


def prior_recurrence_summary(peaks_ext: DataFrame) -> DataFrame:
    """Per dataset: how many earlier max and distal peaks are found again, and at the same marker."""
    return peaks_ext.groupBy("dataset_id").agg(
        F.countDistinct("gene_id").alias("n_genes"),
        _genes_with(F.col("max_id_ext").isNotNull()).alias("n_max_found"),
        _genes_with(F.col("max_id_ext") == F.col("max_id")).alias("n_max_same"),
        _genes_with(F.col("distal_id_ext").isNotNull()).alias("n_distal_found"),
        _genes_with(F.col("distal_id_ext") == F.col("distal_id")).alias("n_distal_same"))


def max_peak_distance(peaks: DataFrame) -> DataFrame:
    """Distance in Mb from each gene's start to its strongest eQTL on the same chromosome."""
    same = F.col("max_chr") == F.col("chr_gene")
    return peaks.select(
        "dataset_id", "gene_id", "symbol", "chr_gene", "start", "max_id",
        same.alias("same_chr"),
        F.when(same, F.abs(F.col("max_pos") - F.col("start"))).alias("distance"))
