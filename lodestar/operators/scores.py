"""Stored LOD scores: cleaning, locating on the map, consolidation, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import clean_double

SCORE_KEY = ["dataset_id", "marker_id", "gene_id"]
# So many scores are searched for copies in one task.
TASK_ROWS = 250_000


def clean_scores(lod_scores: DataFrame) -> DataFrame:
    """``dataset_id, marker_id, gene_id, lod`` with NaN scores as null."""
    return lod_scores.select("dataset_id", "marker_id", "gene_id",
                             clean_double("lod").alias("lod"))


def locate_lods(lod_scores: DataFrame, markers: DataFrame, broadcast: bool = True) -> DataFrame:
    """Scores of positioned map markers, with the marker's ``chr``, ``pos`` and order.

    An inner join: scores of pseudo-markers or unpositioned markers vanish.
    Repeated rows are kept.  The marker table grows with the marker count
    only; ``broadcast`` ships it to the scan tasks so the score table is
    never shuffled here.
    """
    m = F.broadcast(markers) if broadcast else markers
    return (clean_scores(lod_scores).join(m, "marker_id")
            .select("dataset_id", "marker_id", "gene_id", "lod", "chr", "pos", "marker_ord"))


def consolidate_lod_scores(lod_scores: DataFrame) -> DataFrame:
    """One row per ``(dataset_id, marker_id, gene_id)``; NaN becomes null.

    Copies of a key are identical, so any copy serves.  Few rows have copies, so
    folding them where they are read would hold nearly all rows of an input
    split.  Rows go to their gene's task first instead, and the number of tasks
    follows the number of rows.
    """
    tasks = max(1, -(-lod_scores.count() // TASK_ROWS))
    return (clean_scores(lod_scores).repartition(tasks, "dataset_id", "gene_id").groupBy(*SCORE_KEY)
            .agg(F.max("lod").alias("lod"))
            .select(*SCORE_KEY, "lod"))


REASONS = ["unmapped_marker", "missing_lod", "duplicate", "ok"]


def _copy_groups(lod_scores: DataFrame, markers: DataFrame, broadcast: bool) -> DataFrame:
    """Identical score rows folded into one row with their copy count ``n``.

    A hash aggregate with a map-side combine: a key repeated many times is
    reduced in each scan task before anything is shuffled.
    """
    positioned = markers.select("marker_id").distinct().withColumn("_mapped", F.lit(True))
    m = F.broadcast(positioned) if broadcast else positioned
    groups = clean_scores(lod_scores).groupBy(*SCORE_KEY, "lod").agg(F.count("*").alias("n"))
    return groups.join(m, "marker_id", "left").select(
        *SCORE_KEY, "lod", "n",
        F.when(F.col("_mapped").isNull(), F.lit("unmapped_marker"))
        .when(F.col("lod").isNull(), F.lit("missing_lod"))
        .alias("fault"))


def reason_rows(fault, first_reason, n):
    """The reasons of a group of ``n`` identical rows, as an array of ``(reason, copies)``.

    A fault applies to every copy.  Otherwise the first copy gets
    ``first_reason`` and the other ``n - 1`` are ``duplicate``.  At most two
    entries per group, so a row repeated any number of times stays two rows.
    """
    def entry(reason, copies):
        return F.struct(reason.alias("reason"), copies.cast("long").alias("copies"))

    first = entry(first_reason, F.lit(1))
    return (F.when(fault.isNotNull(), F.array(entry(fault, n)))
            .when(n > 1, F.array(first, entry(F.lit("duplicate"), n - 1)))
            .otherwise(F.array(first)))


def classify_lod_scores(lod_scores: DataFrame, markers: DataFrame,
                        broadcast: bool = True) -> DataFrame:
    """Every distinct score row with its reason and the number of input rows it stands for.

    ``unmapped_marker``: not a positioned map marker.  ``missing_lod``: null
    or NaN score.  ``duplicate``: an identical earlier copy exists (of k
    identical rows, k - 1 are duplicates).  Otherwise ``ok``.  Copies are
    carried as a ``copies`` count rather than rebuilt as rows: the counts of
    all output rows add up to the input row count, and no task emits more
    rows than it read, however often one row is repeated.
    """
    groups = _copy_groups(lod_scores, markers, broadcast)
    rows = groups.select(*SCORE_KEY, "lod", F.explode(
        reason_rows(F.col("fault"), F.lit("ok"), F.col("n"))).alias("r"))
    return rows.select(*SCORE_KEY, "lod", "r.reason", "r.copies")


def lod_score_report(classified: DataFrame) -> DataFrame:
    """Rows and distinct genes per ``(dataset_id, reason)`` of :func:`classify_lod_scores`."""
    return classified.groupBy("dataset_id", "reason").agg(
        F.sum("copies").alias("n_rows"), F.countDistinct("gene_id").alias("n_genes"))


def lod_score_coverage(lod_scores: DataFrame, markers: DataFrame, broadcast: bool = True) -> DataFrame:
    """Per dataset and scored gene: how many positioned map markers have a score.

    A scan writes every gene at every marker, so a gene with fewer scored
    markers than the map holds points to a partial or failed output shard.
    Columns: ``map_markers`` (positioned markers in the map),
    ``scored_markers`` (of those, the ones with a non-null score for the
    gene), ``unscored_markers``, ``unmapped_markers`` (markers with score rows
    but no position in the map) and ``complete``.  Repeated copies of a
    score row count once.  Markers are joined on the map side; copies are
    folded by an aggregation with map-side combine before the per-gene count.
    """
    ids = markers.select("marker_id").distinct()
    m = ids.withColumn("_mapped", F.lit(True))
    m = F.broadcast(m) if broadcast else m
    per_marker = (clean_scores(lod_scores).join(m, "marker_id", "left")
                  .groupBy("dataset_id", "gene_id", "marker_id")
                  .agg(F.max(F.col("lod").isNotNull()).alias("_scored"),
                       F.max(F.coalesce("_mapped", F.lit(False))).alias("_mapped")))
    per_gene = per_marker.groupBy("dataset_id", "gene_id").agg(
        F.count_if(F.col("_mapped") & F.col("_scored")).alias("scored_markers"),
        F.count_if(~F.col("_mapped")).alias("unmapped_markers"))
    n_map = ids.agg(F.count("*").alias("n")).scalar()
    return per_gene.select(
        "dataset_id", "gene_id", n_map.alias("map_markers"), "scored_markers",
        (n_map - F.col("scored_markers")).alias("unscored_markers"), "unmapped_markers",
        (F.col("scored_markers") == n_map).alias("complete"))
