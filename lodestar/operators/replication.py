"""Which eQTLs are shared: the peaks of one dataset looked up in all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions import best_of, window_bounds
from lodestar.operators.genes import scanned_keys
from lodestar.operators.scores import locate_lods
from lodestar.plans.sizing import fits_broadcast
from lodestar.session import materialized

LOOKUP_KEY = ["ext_dataset_id", "dataset_id", "gene_id", "peak"]
ANCHOR = ["ext_id", "ext_chr", "ext_pos", "ext_lod"]


def peak_anchors(peaks: DataFrame, kinds: tuple[str, ...] = ("local", "distal")) -> DataFrame:
    """One row per dataset, gene and kind of peak that was found, from a peak summary."""
    entries = [F.struct(F.lit(k).alias("peak"), F.col(f"{k}_id").alias("ext_id"), F.col(f"{k}_chr").alias("ext_chr"),
                        F.col(f"{k}_pos").alias("ext_pos"), F.col(f"{k}_lod").alias("ext_lod")) for k in kinds]
    return (peaks.select(F.col("dataset_id").alias("ext_dataset_id"), "gene_id", F.inline(F.array(*entries)))
            .where("ext_id is not null").distinct())


def replicate_peaks(lod_scores: DataFrame, markers: DataFrame, anchors: DataFrame, window_size: float = 5.0,
                    broadcast: bool = True) -> DataFrame:
    """Look up every peak of ``anchors`` in all other datasets that scored the same gene.

    Returns the anchor and, from the other dataset, the best marker within
    ``window_size`` Mb around it (``marker_id``, ``chr``, ``pos``, ``lod``;
    nulls if none has a score there) and ``same_lod``, the score at the
    anchor's own marker.  Repeated score rows change nothing.

    A score is joined only with the anchors of its gene on its chromosome, and
    only the best per anchor is shuffled.
    """
    scored = scanned_keys(lod_scores)
    lookups = materialized(anchors.join(scored, "gene_id").where("dataset_id <> ext_dataset_id")
                           .select(*LOOKUP_KEY, *ANCHOR))
    low, high = window_bounds(F.col("ext_pos"), window_size)
    near = lookups.select(*LOOKUP_KEY, "ext_id", F.col("ext_chr").alias("chr"), low.alias("low"), high.alias("high"))
    near = F.broadcast(near) if fits_broadcast(near) else near
    inside = F.col("pos").between(F.col("low"), F.col("high"))
    same = F.col("marker_id") == F.col("ext_id")
    key = F.struct("lod", (-F.col("marker_ord")).alias("rank"), "marker_id", "chr", "pos")
    found = (locate_lods(lod_scores, markers, broadcast).where("lod is not null")
             .join(near, ["dataset_id", "gene_id", "chr"]).where(inside | same)
             .groupBy(*LOOKUP_KEY).agg(best_of(inside, key).alias("best"),
                                       F.max(F.when(same, F.col("lod"))).alias("same_lod")))
    return lookups.join(found, LOOKUP_KEY, "left").select(
        *LOOKUP_KEY, *ANCHOR, "best.marker_id", "best.chr", "best.pos", "best.lod", "same_lod")
