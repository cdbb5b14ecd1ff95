"""Gene annotations: which genes were scanned, their distinct rows and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import BP_PER_MB, BP_THRESHOLD, clean_double
from lodestar.operators.markers import UNITS

ANNOTATION_COLUMNS = ["dataset_id", "gene_id", "symbol", "chr_gene", "start"]


def scanned_keys(lod_scores: DataFrame) -> DataFrame:
    """Distinct ``(dataset_id, gene_id)`` that have at least one score row.

    Only the two key columns are read, and duplicates are removed on the map
    side before the shuffle.
    """
    return lod_scores.select("dataset_id", "gene_id").distinct()


def scanned_genes(gene_annot: DataFrame, lod_scores: DataFrame) -> DataFrame:
    """Annotation rows, repeats kept, of genes with a score row in their dataset.

    Judged before markers are mapped: a score at an unmapped marker counts.
    """
    return gene_annot.join(scanned_keys(lod_scores), ["dataset_id", "gene_id"], "left_semi")


def distinct_annotations(annotations: DataFrame) -> DataFrame:
    """Distinct ``dataset_id, gene_id, symbol, chr_gene, start``; nulls compare equal."""
    return annotations.select(
        "dataset_id", "gene_id", "symbol", F.col("chr").alias("chr_gene"),
        clean_double("start").alias("start")).distinct()


def start_votes(genes: DataFrame, unit: str = "auto") -> DataFrame:
    """Per dataset, the divisor that puts gene starts in Mb.

    Voters are rows with a start and a chromosome other than ``MT``
    (mitochondrial coordinates are tiny in any unit).  With ``auto`` the
    starts are divided by 1e6 when every voter is above 200,000, or when
    there is no voter at all.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    if unit != "auto":
        fixed = BP_PER_MB if unit == "bp" else 1.0
        return genes.select("dataset_id").distinct().withColumn("scale", F.lit(fixed))
    voter = F.col("start").isNotNull() & F.col("chr_gene").isNotNull() & (F.col("chr_gene") != "MT")
    vote = F.coalesce(F.bool_and(F.when(voter, F.col("start") > F.lit(BP_THRESHOLD))), F.lit(True))
    return genes.groupBy("dataset_id").agg(
        F.when(vote, F.lit(BP_PER_MB)).otherwise(F.lit(1.0)).alias("scale"))


def normalize_gene_units(genes: DataFrame, unit: str = "auto") -> DataFrame:
    """Distinct annotation rows with ``start`` in Mb, voted per dataset."""
    votes = start_votes(genes, unit)
    return (genes.join(votes, "dataset_id")
            .select("dataset_id", "gene_id", "symbol", "chr_gene",
                    (F.col("start") / F.col("scale")).alias("start")))


def prepared_genes(gene_annot: DataFrame, lod_scores: DataFrame, unit: str = "auto") -> DataFrame:
    """Scanned, distinct and converted annotation rows, as the peak jobs use them."""
    return normalize_gene_units(distinct_annotations(scanned_genes(gene_annot, lod_scores)), unit)


def genes_off_map(genes: DataFrame, markers: DataFrame) -> DataFrame:
    """Distinct ``dataset_id, gene_id, chr_gene`` whose chromosome has no positioned marker."""
    mapped = markers.select(F.col("chr").alias("chr_gene")).distinct()
    keys = genes.select("dataset_id", "gene_id", "chr_gene").distinct()
    return keys.join(mapped, "chr_gene", "left_anti").select("dataset_id", "gene_id", "chr_gene")
