"""Per-gene eQTL peaks from located LOD scores.

The peak summary reads stored scores twice: for the highest scores, then for
the markers that have them.  Scores are joined on the map side to the marker
table and to a per-gene dimension that carries every window the gene needs
(its cis windows, the anchors of an earlier run and its nearest markers), then one grouped aggregation keeps, per gene and per
kind of peak, only the best marker.  Only those partial winners are
shuffled.  Everything after the aggregation works on one row per gene; that
small per-row result is written to the checkpoint folder once, because the
three readers that finish it would otherwise each re-run the aggregation.

Gene starts may be stored in bp or Mb, and the rule that decides (a vote
over the scanned genes of a dataset) is only known after the scores are
read.  With ``unit="auto"`` the dimension therefore carries the windows for
both readings and the vote picks one afterwards, instead of reading the
score table once more to learn which genes were scanned.

Peak semantics: a peak is the highest non-null LOD among mapped markers that
meet the peak's condition; equal LODs go to the marker with the lowest map
order; no qualifying marker gives four nulls.  A gene with several distinct
annotation rows pools its windows: ``local`` is inside any of them,
``distal`` outside at least one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions import (
    BP_PER_MB, best_of, best_pair, peak_fields, window_bounds, within_window,
)
from lodestar.operators.genes import ANNOTATION_COLUMNS, start_votes
from lodestar.operators.nearest import marker_segments, nearest_marker_join
from lodestar.operators.scores import clean_scores
from lodestar.session import materialized

GENE_KEY = ["dataset_id", "gene_id"]
DEFAULT_WINDOW = 5.0

# Anchors of an earlier run, re-scored around: output peak name, chr and pos columns.
PRIOR_ANCHORS = {
    "max_ext": ("ext_max_chr", "ext_max_pos"),
    "distal_ext": ("ext_distal_chr", "ext_distal_pos"),
}


def _scales(unit: str) -> list[float]:
    if unit == "auto":
        return [BP_PER_MB, 1.0]
    if unit == "bp":
        return [BP_PER_MB]
    if unit == "Mb":
        return [1.0]
    raise ValueError(f"unit must be 'auto', 'bp' or 'Mb', not {unit!r}")


class PeakPlan:
    """The parts of a peak summary: gene rows, the gene dimension and the aggregation.

    The dimension has one row per distinct annotation row (for a comparison
    with an earlier run, per distinct earlier-run row) with its window edges
    under each unit reading and its nearest markers as plain columns.  The
    score table joins it on the gene key, so a gene annotated twice sees
    its scores twice; a peak is then computed per dimension row with plain
    comparisons inside whole-stage code generation, and the per-row winners
    are pooled per gene on the small result: the best inside any window is
    the best of the per-window bests, and likewise outside.

    ``peak_summary`` chains the parts for a batch job; a streaming job keeps
    the per-row aggregate as state and finishes it on every trigger.
    """

    def __init__(self, markers: DataFrame, annotations: DataFrame, *,
                 peaks: tuple[str, ...] = ("nearest", "max", "local", "distal"),
                 window_size: float = DEFAULT_WINDOW, unit: str = "auto",
                 broadcast_markers: bool = True, broadcast_genes: bool = True):
        self.scales = _scales(unit)
        self.unit, self.peaks, self.window_size = unit, tuple(peaks), window_size
        self.markers = markers
        self.broadcast_markers, self.broadcast_genes = broadcast_markers, broadcast_genes
        self.want_near = "nearest" in peaks
        self.ext = [p for p in peaks if p in PRIOR_ANCHORS]
        unknown = [p for p in peaks if p not in ("nearest", "max", "local", "distal", *PRIOR_ANCHORS)]
        if unknown:
            raise ValueError(f"unknown peak(s) {unknown}")
        self.need_regions = any(p in peaks for p in ("local", "distal"))
        self.derive_max = "max" in peaks and self.need_regions
        anchor_cols = [c for name in self.ext for c in PRIOR_ANCHORS[name]]
        rows = annotations.select(*ANNOTATION_COLUMNS, *anchor_cols).distinct()
        segments = marker_segments(markers) if self.want_near else None
        for i, scale in enumerate(self.scales):
            lower, upper = window_bounds(F.col("start") / F.lit(scale), window_size)
            rows = rows.withColumn(f"lo{i}", lower).withColumn(f"hi{i}", upper)
            if self.want_near:
                rows = rows.withColumn(f"_probe{i}", F.col("start") / F.lit(scale))
                rows = nearest_marker_join(rows, None, "chr_gene", f"_probe{i}",
                                           broadcast=broadcast_markers, out=f"near{i}",
                                           segments=segments)
                rows = rows.drop(f"_probe{i}", f"near{i}_ord")
        for name in self.ext:
            chr_col, pos_col = PRIOR_ANCHORS[name]
            lower, upper = window_bounds(F.col(pos_col), window_size)
            rows = rows.withColumn(f"{name}_lo", lower).withColumn(f"{name}_hi", upper)
        self.dimension = rows
        self.row_key = [c for c in rows.columns]

    def facts(self, lod_scores: DataFrame, dimension: DataFrame, key: list[str]) -> DataFrame:
        """``key``, score, map order, position and conditions of each score and row of its gene (map-side joins).

        The aggregation sorts these rows, so they hold nothing else.
        """
        m = F.broadcast(self.markers) if self.broadcast_markers else self.markers
        dim = F.broadcast(dimension) if self.broadcast_genes else dimension
        return clean_scores(lod_scores).join(m, "marker_id", "left").join(dim, GENE_KEY).select(
            *key, "lod", "marker_ord", "pos", *self.conditions())

    def conditions(self) -> list[Column]:
        """Whether a marker lies in each of the row's windows (``in_``) and is its nearest one (``hit``)."""
        chr_, pos = F.col("chr"), F.col("pos")
        found = []
        for i in range(len(self.scales)):
            if self.need_regions:
                found.append(within_window(chr_, pos, F.col("chr_gene"), F.col(f"lo{i}"), F.col(f"hi{i}"))
                             .alias(f"in_{i}"))
            if self.want_near:
                found.append(((F.col("marker_id") == F.col(f"near{i}_id")) & pos.isNotNull()).alias(f"hit{i}"))
        for name in self.ext:
            found.append(within_window(chr_, pos, F.col(PRIOR_ANCHORS[name][0]), F.col(f"{name}_lo"),
                                       F.col(f"{name}_hi")).alias(f"in_{name}"))
        return found

    def contests(self) -> dict[str, Column]:
        """For each partial winner, the condition that its markers meet."""
        found = {}
        if self.need_regions:
            for i in range(len(self.scales)):
                found[f"local{i}"], found[f"distal{i}"] = F.col(f"in_{i}"), ~F.col(f"in_{i}")
        if "max" in self.peaks and not self.derive_max:
            found["max"] = F.lit(True)
        return found | {name: F.col(f"in_{name}") for name in self.ext}

    def aggregations(self) -> list[Column]:
        aggs = [best_of(condition).alias(name) for name, condition in self.contests().items()]
        if self.want_near:
            for i in range(len(self.scales)):
                aggs.append(F.max(F.when(F.col(f"hit{i}"), F.lit(True))).alias(f"nhit{i}"))
                aggs.append(F.max(F.when(F.col(f"hit{i}"), F.col("lod"))).alias(f"nlod{i}"))
        return aggs

    def _by_order(self) -> DataFrame:
        m = self.markers.select(F.col("marker_ord").alias("_ord"), F.col("marker_id").alias("_id"),
                                F.col("chr").alias("_chr"), F.col("pos").alias("_pos"))
        return F.broadcast(m) if self.broadcast_markers else m

    def _by_id(self) -> DataFrame:
        m = (self.markers.groupBy(F.col("marker_id").alias("_nid"))
             .agg(F.max(F.struct("chr", "pos")).alias("_site")))
        return F.broadcast(m) if self.broadcast_markers else m

    def resolve(self, df: DataFrame, col: str) -> DataFrame:
        """Replace the ``(lod, rank)`` winner in ``col`` by ``(id, chr, pos, lod)`` of its marker."""
        found = (df.withColumn("_ord", -F.col(col).getField("rank"))
                 .join(self._by_order(), "_ord", "left"))
        return found.withColumn(col, F.when(F.col(col).isNotNull(), F.struct(
            F.col("_id").alias("id"), F.col("_chr").alias("chr"), F.col("_pos").alias("pos"),
            F.col(col).getField("lod").alias("lod")))).drop("_ord", "_id", "_chr", "_pos")

    def per_row(self, lod_scores: DataFrame) -> DataFrame:
        """One row per scored dimension row with its partial winners.

        The grouping key starts with a 64-bit hash of the row so that the
        sort the struct aggregates need compares longs first.
        """
        key = self.row_key
        return (self.facts(lod_scores, self.dimension, key)
                .groupBy(F.xxhash64(*key).alias("_h"), *key)
                .agg(*self.aggregations()).drop("_h"))

    def stored_per_row(self, lod_scores: DataFrame, reread: bool = True) -> DataFrame:
        """:meth:`per_row`, written to the checkpoint folder.

        The dimension is written first with a number for each row, by which
        scores are grouped.  Choosing among equal scores by map order sorts the
        scores.  With ``reread`` a first pass finds each row's highest scores,
        which needs no sort, and only scores that reach them are sorted.
        """
        rows = materialized(self.dimension.withColumn("_row", F.monotonically_increasing_id()))
        if not reread:
            best = self.facts(lod_scores, rows, ["_row"]).groupBy("_row").agg(*self.aggregations())
            return materialized(best.join(rows, "_row").drop("_row"))
        contests = self.contests()
        tops = [f"top_{name}" for name in contests]
        highest = self.facts(lod_scores, rows, ["_row"]).groupBy("_row").agg(F.lit(True).alias("_scored"), *[
            F.max(F.when(condition & F.col("pos").isNotNull(), F.col("lod"))).alias(f"top_{name}")
            for name, condition in contests.items()])
        rows = materialized(rows.join(highest, "_row").drop("_scored"))
        reached = [condition & (F.col("lod") == F.col(f"top_{name}")) for name, condition in contests.items()]
        if self.want_near:
            reached += [F.col(f"hit{i}") for i in range(len(self.scales))]
        best = self.facts(lod_scores, rows, ["_row", *tops]).where(reduce(or_, reached)).groupBy("_row").agg(
            *self.aggregations())
        return materialized(rows.join(best, "_row", "left").drop("_row", *tops))

    def finish(self, per_row: DataFrame) -> DataFrame:
        """Annotation rows of scanned genes with the unit vote applied and peaks chosen."""
        scales = self.scales
        pooled_cols = []
        if self.need_regions:
            for i in range(len(scales)):
                pooled_cols += [f"local{i}", f"distal{i}"]
        if "max" in self.peaks and not self.derive_max:
            pooled_cols.append("max")
        pooled_cols += self.ext
        near_cols = ([f"{c}{i}" for i in range(len(scales)) for c in ("nhit", "nlod")]
                     if self.want_near else [])
        near_ids = [f"near{i}_id" for i in range(len(scales))] if self.want_near else []
        scanned = per_row.groupBy(*ANNOTATION_COLUMNS).agg(
            *[F.max(c).alias(c) for c in near_cols + near_ids],
            F.lit(True).alias("_scanned"))
        if pooled_cols:
            pooled = per_row.groupBy(*GENE_KEY).agg(*[F.max(c).alias(c) for c in pooled_cols])
            scanned = scanned.join(pooled, GENE_KEY)
        votes = start_votes(scanned, self.unit)
        chosen = scanned.join(votes, "dataset_id")

        def pick(prefix: str, suffix: str = "") -> Column:
            if len(scales) == 1:
                return F.col(f"{prefix}0{suffix}")
            return F.when(F.col("scale") == F.lit(scales[0]), F.col(f"{prefix}0{suffix}")).otherwise(
                F.col(f"{prefix}1{suffix}"))

        winners = {}
        for p in self.peaks:
            if p == "max":
                winners[p] = (best_pair(pick("local"), pick("distal")) if self.derive_max
                              else F.col("max"))
            elif p in ("local", "distal"):
                winners[p] = pick(p)
            elif p != "nearest":
                winners[p] = F.col(p)
        keep = [*ANNOTATION_COLUMNS[:4], (F.col("start") / F.col("scale")).alias("start")]
        if self.want_near:
            keep += [pick("near", "_id").alias("_near_id"), pick("nhit").alias("_near_hit"),
                     pick("nlod").alias("_near_lod")]
        chosen = chosen.select(*keep, *[w.alias(f"_pk_{p}") for p, w in winners.items()])
        for p in winners:
            chosen = self.resolve(chosen, f"_pk_{p}")
        if self.want_near:
            chosen = chosen.join(self._by_id(), chosen["_near_id"] == F.col("_nid"), "left")

        out = [F.col(c) for c in ANNOTATION_COLUMNS]
        for p in self.peaks:
            if p == "nearest":
                site = F.when(F.col("_near_hit"), F.col("_site"))
                out += [F.col("_near_id").alias("nearest_id"),
                        site.getField("chr").alias("nearest_chr"),
                        site.getField("pos").alias("nearest_pos"),
                        F.col("_near_lod").alias("nearest_lod")]
            elif p in ("max", "local", "distal"):
                out += peak_fields(f"_pk_{p}", p)
            else:
                out += peak_fields(f"_pk_{p}", p.removesuffix("_ext"), "_ext")
        return chosen.select(*out)


def peak_summary(lod_scores: DataFrame, markers: DataFrame, annotations: DataFrame, *,
                 peaks: tuple[str, ...] = ("nearest", "max", "local", "distal"),
                 window_size: float = DEFAULT_WINDOW, unit: str = "auto",
                 broadcast_markers: bool = True, broadcast_genes: bool = True, reread: bool = True) -> DataFrame:
    """Peaks of every annotated, scanned gene: one row per distinct annotation row.

    ``lod_scores``: ``dataset_id, marker_id, gene_id, lod`` (NaN is treated as
    null).  ``markers``: positioned markers in Mb.  ``annotations``: rows with
    ``dataset_id, gene_id, symbol, chr_gene, start`` (start in stored units);
    for the ``max_ext`` and ``distal_ext`` peaks they also carry the earlier
    run's ``ext_*`` anchor columns (in Mb).  A gene is scanned when it has any
    score row, mapped or not.  Output: the five annotation columns (start in
    Mb) followed by ``<peak>_id, <peak>_chr, <peak>_pos, <peak>_lod`` for each
    requested peak, in the order requested, ``_ext`` peaks with the suffix
    after the field.  Scores are read twice, unless ``reread`` is false: for
    scores that cost more to compute again than to sort.
    """
    plan = PeakPlan(markers, annotations, peaks=peaks, window_size=window_size, unit=unit,
                    broadcast_markers=broadcast_markers, broadcast_genes=broadcast_genes)
    # One row per annotation row: small, and read three times by ``finish``.
    return plan.finish(plan.stored_per_row(lod_scores, reread))


def max_peak(lod_scores: DataFrame, markers: DataFrame, broadcast: bool = True) -> DataFrame:
    """The genome-wide strongest mapped marker of every ``(dataset_id, gene_id)``.

    Every scored gene gives exactly one row; all four fields are null when
    none of its markers is mapped and scored.
    """
    m = F.broadcast(markers) if broadcast else markers
    facts = clean_scores(lod_scores).join(m, "marker_id", "left")
    # One aggregate only: carrying the winner's fields in the struct is cheaper
    # here than looking them up afterwards.
    key = F.struct(F.col("lod"), (-F.col("marker_ord")).alias("rank"),
                   F.col("marker_id").alias("id"), "chr", "pos")
    per_gene = (facts.groupBy(F.xxhash64("dataset_id", "gene_id").alias("_h"), *GENE_KEY)
                .agg(best_of(F.lit(True), key).alias("best")))
    return per_gene.select(*GENE_KEY, *peak_fields("best", "max"))


# Row-level operators: each keeps every score row, for inspection and export.

def annotate_lods(genes: DataFrame, located: DataFrame, broadcast: bool = False) -> DataFrame:
    """Every located score with each annotation row of its gene (inner join).

    ``broadcast`` sends the annotations to every task, so the scores stay
    where they are; the caller has checked their size.
    """
    return (located.join(F.broadcast(genes) if broadcast else genes, GENE_KEY)
            .select(*ANNOTATION_COLUMNS, "marker_id", "chr", "pos", "lod"))


def flag_window(genes: DataFrame, located: DataFrame, window_size: float = DEFAULT_WINDOW,
                broadcast: bool = False) -> DataFrame:
    """Annotated scores with the gene window's edges and whether the marker is inside.

    ``lower = max(0, start - w/2)``, ``upper = start + w/2``, both inclusive;
    ``in_region`` is false, never null, when the start or chromosome is missing.
    """
    lower, upper = window_bounds(F.col("start"), window_size)
    annotated = annotate_lods(genes, located, broadcast)
    return annotated.select(
        "*", lower.alias("lower"), upper.alias("upper")).select(
        "*", within_window(F.col("chr"), F.col("pos"), F.col("chr_gene"),
                           F.col("lower"), F.col("upper")).alias("in_region"))
