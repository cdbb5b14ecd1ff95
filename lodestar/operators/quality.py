"""Input checks: counts of faulty rows per dataset, and quarantine tables.

Each check folds identical rows into one row with a copy count first (a hash
aggregate with a map-side combine), so repeated rows, however many, never
need more than a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.genes import scanned_keys
from lodestar.operators.scores import reason_rows
from lodestar.sources.prior import bad_number


def classify_prior_peaks(prior_text: DataFrame, lod_scores: DataFrame) -> DataFrame:
    """Every distinct text row of a prior peak table with its first fault, or ``ok``.

    ``bad_number``: a start, position or LOD that is neither a number, NA nor
    empty.  ``duplicate``: an identical earlier copy exists.  ``not_scanned``:
    its gene has no score row in its dataset now.  ``copies`` is the number of
    input rows an output row stands for.
    """
    cols = prior_text.columns
    groups = prior_text.groupBy(*cols).agg(F.count("*").alias("n"))
    keys = scanned_keys(lod_scores).withColumn("_scanned", F.lit(True))
    groups = groups.join(keys, ["dataset_id", "gene_id"], "left").select(
        *cols, "n",
        F.when(bad_number(groups), F.lit("bad_number")).alias("fault"),
        F.when(F.col("_scanned").isNull(), F.lit("not_scanned"))
        .otherwise(F.lit("ok")).alias("first_reason"))
    rows = groups.select(*cols, F.explode(
        reason_rows(F.col("fault"), F.col("first_reason"), F.col("n"))).alias("r"))
    return rows.select(*cols, "r.reason", "r.copies")


def prior_peak_report(classified: DataFrame) -> DataFrame:
    """Rows per ``(dataset_id, reason)`` of :func:`classify_prior_peaks`."""
    return classified.groupBy("dataset_id", "reason").agg(F.sum("copies").alias("n_rows"))


def gene_annot_report(gene_annot: DataFrame, lod_scores: DataFrame,
                      marker_map: DataFrame) -> DataFrame:
    """Per dataset, distinct genes with each kind of annotation problem.

    ``null_chr``/``null_start``: some row lacks it.  ``off_map``: some row's
    chromosome is not a chromosome of the map.  ``conflicting``: more than one
    distinct ``(symbol, chr, start)``.  ``repeated``: some row appears more than
    once.  ``not_scanned``: annotated, no score row.  ``not_annotated``: scored,
    no annotation row.
    """
    map_chr = F.broadcast(marker_map.select(F.col("chr").alias("_map_chr")).distinct())
    rows = gene_annot.groupBy(*gene_annot.columns).agg(F.count("*").alias("n"))
    rows = rows.join(map_chr, F.col("chr") == F.col("_map_chr"), "left")
    per_gene = rows.groupBy("dataset_id", "gene_id").agg(
        F.max(F.col("chr").isNull()).alias("null_chr"),
        F.max(F.col("start").isNull() | F.isnan("start")).alias("null_start"),
        F.max(F.col("chr").isNotNull() & F.col("_map_chr").isNull()).alias("off_map"),
        (F.countDistinct(F.struct("symbol", "chr", "start")) > 1).alias("conflicting"),
        F.max(F.col("n") > 1).alias("repeated"),
        F.lit(True).alias("annotated"))
    scored = scanned_keys(lod_scores).withColumn("scanned", F.lit(True))
    both = per_gene.join(scored, ["dataset_id", "gene_id"], "full")

    def n(cond):
        return F.count(F.when(F.coalesce(cond, F.lit(False)), True)).cast("long")

    return both.groupBy("dataset_id").agg(
        n(F.col("null_chr")).alias("null_chr"),
        n(F.col("null_start")).alias("null_start"),
        n(F.col("off_map")).alias("off_map"),
        n(F.col("conflicting")).alias("conflicting"),
        n(F.col("repeated")).alias("repeated"),
        n(F.col("annotated") & F.col("scanned").isNull()).alias("not_scanned"),
        n(F.col("scanned") & F.col("annotated").isNull()).alias("not_annotated"))
