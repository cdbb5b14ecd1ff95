"""Genes that could cause an eQTL: those annotated in its support region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import BP_PER_MB, clean_double
from lodestar.plans.sizing import fits_broadcast

PEAK = ["dataset_id", "gene_id", "marker_id", "chr", "pos", "lod", "region_lo", "region_hi"]
BINS = 500


def gene_spans(gene_annot: DataFrame, votes: DataFrame) -> DataFrame:
    """Every annotated gene's ``from`` and ``to`` in Mb; ``votes`` has each dataset's divisor.

    A missing end counts as the start; rows without a start or chromosome are left out.
    """
    start, end = clean_double("start"), clean_double("end")
    scale = F.coalesce("scale", F.lit(BP_PER_MB))
    return (gene_annot.join(F.broadcast(votes), "dataset_id", "left").where(start.isNotNull() & F.col("chr").isNotNull())
            .select("dataset_id", "chr", F.col("gene_id").alias("candidate_id"), (start / scale).alias("from"),
                    (F.coalesce(end, start) / scale).alias("to")).distinct())


def _bins(low: Column, high: Column) -> Column:
    """The bins of a chromosome, from its ``first`` to its ``last`` gene, that a span touches."""
    def at(c: Column) -> Column:
        inside = F.least(F.greatest(c, F.col("first")), F.col("last"))
        return F.coalesce(F.floor((inside - F.col("first")) * BINS / F.nullif(F.col("last") - F.col("first"), F.lit(0))),
                          F.lit(0))
    return F.explode(F.sequence(at(low), at(high))).alias("bin")


def candidate_genes(intervals: DataFrame, spans: DataFrame, local_peaks: DataFrame) -> DataFrame:
    """One row per peak and gene of its dataset that overlaps the peak's region.

    ``intervals`` has the peaks with ``region_lo`` and ``region_hi``, where null
    leaves that side open; ``spans`` comes from :func:`gene_spans`.
    ``distance`` is from the peak to the nearest start of the gene.
    ``local_lod`` is the score of the gene's own local peak, from
    ``local_peaks``, if that lies in the region.

    Regions and genes meet in bins of their chromosome, so that a region is
    compared with the genes around it and not with a whole chromosome.
    """
    ends = F.broadcast(spans.groupBy("dataset_id", "chr").agg(
        F.least(F.min("from"), F.min("to")).alias("first"), F.greatest(F.max("from"), F.max("to")).alias("last")))
    genes = spans.join(ends, ["dataset_id", "chr"]).select(*spans.columns, _bins(F.col("from"), F.col("to")))
    regions = intervals.join(ends, ["dataset_id", "chr"]).select(
        *PEAK, _bins(F.coalesce("region_lo", "first"), F.coalesce("region_hi", "last")))
    low, high = F.col("region_lo"), F.col("region_hi")
    overlaps = (low.isNull() | (F.col("to") >= low)) & (high.isNull() | (F.col("from") <= high))
    found = regions.join(genes, ["dataset_id", "chr", "bin"]).where(overlaps).groupBy(*PEAK, "candidate_id").agg(
        F.min(F.abs(F.col("pos") - F.col("from"))).alias("distance"))
    own = local_peaks.where("local_id is not null").select(
        "dataset_id", F.col("gene_id").alias("candidate_id"), "local_chr", "local_pos", "local_lod").distinct()
    own = F.broadcast(own) if fits_broadcast(own) else own
    inside = (F.col("local_chr") == F.col("chr")) & (low.isNull() | (F.col("local_pos") >= low)) \
        & (high.isNull() | (F.col("local_pos") <= high))
    return found.join(own, ["dataset_id", "candidate_id"], "left").select(
        *PEAK, "candidate_id", "distance", F.when(inside, F.col("local_lod")).alias("local_lod"))
