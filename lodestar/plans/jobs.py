"""Jobs over a folder of input tables.

Every function takes a SparkSession and the folder that holds the tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Inputs are checked
against their schemas before any row is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import candidates as C
from lodestar.operators import effects as E
from lodestar.operators import genes as G
from lodestar.operators import intervals as I
from lodestar.operators import markers as M
from lodestar.operators import mediation as D
from lodestar.operators import peaks as P
from lodestar.operators import permutations as T
from lodestar.operators import quality as Q
from lodestar.operators import replication as RP
from lodestar.operators import scan as SC
from lodestar.operators import scores as S
from lodestar.operators import summaries as R
from lodestar.operators.nearest import nearest_marker_join
from lodestar.operators.shards import DEFAULT_BATCH
from lodestar.operators.shards import assign_shards as assign_shards_op
from lodestar.operators.shards import shard_manifest as shard_manifest_op
from lodestar.plans.sizing import fits_broadcast
from lodestar.schemas import GENE_PEAKS_COLUMNS, GENE_PEAKS_EXT_COLUMNS, LOD_SCORES
from lodestar.session import ensure_checkpoint_dir, materialized, run_dir
from lodestar.sources.prior import prior_annotations, read_prior_text, type_prior_peaks
from lodestar.sources.prior import project_prior_peaks as project_prior_peaks_op
from lodestar.sources.sinks import passed, read_peak_shards, write_by_dataset, write_quarantine
from lodestar.sources.sinks import write_peak_shards as write_peak_shards_op
from lodestar.sources.sinks import written_shards
from lodestar.sources.tables import clean_expression, read_table
from lodestar.sources.tables import select_gene_range as select_gene_range_op
from lodestar.sources.wide import unpivot_many


class Inputs:
    """The tables of one root folder, read lazily, plus broadcast decisions.

    ``earlier_run`` names CSV output of an earlier run that stands in for the
    ``prior_peaks`` table; ``dataset_id`` is its dataset if the files name none.
    """

    def __init__(self, spark: SparkSession, root: str, unit: str = "auto",
                 earlier_run: str | None = None, dataset_id: str | None = None):
        self.spark, self.root, self.unit = spark, root, unit
        self._cache: dict[str, object] = {}
        if earlier_run:
            self._cache["prior_peaks"] = read_prior_text(spark, earlier_run, dataset_id)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def markers(self) -> DataFrame:
        """Positioned markers in Mb, written once to the checkpoint folder.

        The marker table is small and every job uses it several times (as a
        broadcast side and to build the nearest-marker segments); a
        checkpoint turns each use into a plain scan of a few files.
        """
        if "markers" not in self._cache:
            ensure_checkpoint_dir(self.spark)
            prepared = M.prepared_markers(self.table("marker_map"), self.unit)
            self._cache["markers"] = prepared.checkpoint(eager=True)
        return self._cache["markers"]

    @property
    def small_markers(self) -> bool:
        if "small_markers" not in self._cache:
            self._cache["small_markers"] = fits_broadcast(self.markers)
        return self._cache["small_markers"]

    def small(self, name: str) -> bool:
        """Whether a table derived from ``name`` row by row may be broadcast."""
        key = f"small_{name}"
        if key not in self._cache:
            self._cache[key] = fits_broadcast(self.table(name))
        return self._cache[key]

    def genes(self) -> DataFrame:
        """Scanned, distinct, unit-converted annotation rows (two-step form)."""
        return G.prepared_genes(self.table("gene_annot"), self.table("lod_scores"), self.unit)

    def located(self) -> DataFrame:
        return S.locate_lods(self.table("lod_scores"), self.markers, self.small_markers)


def _peaks(spark: SparkSession, root: str, peaks: tuple[str, ...], window_size: float,
           unit: str) -> DataFrame:
    inp = Inputs(spark, root, unit)
    annotations = G.distinct_annotations(inp.table("gene_annot"))
    return P.peak_summary(inp.table("lod_scores"), inp.markers, annotations, peaks=peaks,
                          window_size=window_size, unit=unit,
                          broadcast_markers=inp.small_markers,
                          broadcast_genes=inp.small("gene_annot"))


def gene_peaks(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
               unit: str = "auto") -> DataFrame:
    """Nearest, genome-wide, local (cis) and distal (trans) peaks of every
    annotated, scanned gene of every dataset, from stored LOD scores."""
    return _peaks(spark, root, ("nearest", "max", "local", "distal"), window_size,
                  unit).select(*GENE_PEAKS_COLUMNS)


def nearest_marker(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """The positioned marker nearest each annotated, scanned gene's start."""
    inp = Inputs(spark, root, unit)
    rows = inp.genes()
    return nearest_marker_join(rows, inp.markers, "chr_gene", "start",
                               broadcast=inp.small_markers).drop("nearest_ord")


def nearest_lod(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """The nearest marker of each annotated, scanned gene, with its score for that gene."""
    return _peaks(spark, root, ("nearest",), P.DEFAULT_WINDOW, unit)


def local_peak(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
               unit: str = "auto") -> DataFrame:
    """The strongest cis eQTL of each gene, within the window around its start."""
    return _peaks(spark, root, ("local",), window_size, unit)


def distal_peak(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
                unit: str = "auto") -> DataFrame:
    """The strongest trans eQTL of each gene, outside its cis window."""
    return _peaks(spark, root, ("distal",), window_size, unit)


def max_peak(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """The genome-wide strongest mapped marker of every scored gene."""
    inp = Inputs(spark, root, unit)
    return P.max_peak(inp.table("lod_scores"), inp.markers, inp.small_markers)


def qtl_intervals(spark: SparkSession, root: str, threshold: float = 6.0, drop: float = 1.5,
                  unit: str = "auto") -> DataFrame:
    """All eQTL peaks of every gene above a threshold, each with its support interval."""
    inp = Inputs(spark, root, unit)
    return I.qtl_intervals(inp.table("lod_scores"), inp.markers, threshold, drop, inp.small_markers)


def candidate_genes(spark: SparkSession, root: str, threshold: float = 6.0, drop: float = 1.5,
                    unit: str = "auto") -> DataFrame:
    """The annotated genes in every eQTL's support region, with their own local eQTL there."""
    inp = Inputs(spark, root, unit)
    peaks = I.qtl_regions(inp.table("lod_scores"), inp.markers, threshold, drop, inp.small_markers)
    votes = G.start_votes(G.distinct_annotations(scanned_genes(spark, root)), unit)
    return C.candidate_genes(peaks, C.gene_spans(inp.table("gene_annot"), votes), local_peak(spark, root, unit=unit))


def replicate_peaks(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
                    unit: str = "auto") -> DataFrame:
    """Every dataset's local and distal peaks looked up in all other datasets that scored the gene."""
    inp = Inputs(spark, root, unit)
    anchors = RP.peak_anchors(_peaks(spark, root, ("local", "distal"), window_size, unit))
    return RP.replicate_peaks(inp.table("lod_scores"), inp.markers, anchors, window_size, inp.small_markers)


def flatten_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per marker of the nested map, in map order."""
    return M.flatten_map(read_table(spark, root, "marker_map"))


def clean_markers(spark: SparkSession, root: str) -> DataFrame:
    """Flattened markers that have a position."""
    return M.clean_markers(M.flatten_map(read_table(spark, root, "marker_map")))


def normalize_marker_units(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """Positioned markers in Mb."""
    return Inputs(spark, root, unit).markers


def map_coverage(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """Per chromosome: markers, positioned markers, span in Mb, shared positions."""
    return M.map_coverage(read_table(spark, root, "marker_map"), unit)


def locate_lods(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """Scores of positioned map markers with the marker's chromosome, Mb position, order."""
    return Inputs(spark, root, unit).located()


def scanned_genes(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows of genes with any score row in their dataset."""
    return G.scanned_genes(read_table(spark, root, "gene_annot"),
                           read_table(spark, root, "lod_scores"))


def distinct_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct annotation rows of scanned genes, starts as stored."""
    return G.distinct_annotations(scanned_genes(spark, root))


def normalize_gene_units(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """Distinct annotation rows of scanned genes with starts in Mb."""
    return Inputs(spark, root, unit).genes()


def genes_off_map(spark: SparkSession, root: str) -> DataFrame:
    """Scanned genes whose chromosome has no positioned marker."""
    inp = Inputs(spark, root)
    return G.genes_off_map(G.distinct_annotations(scanned_genes(spark, root)), inp.markers)


def annotate_lods(spark: SparkSession, root: str, unit: str = "auto") -> DataFrame:
    """Every located score with each annotation row of its gene."""
    inp = Inputs(spark, root, unit)
    return P.annotate_lods(inp.genes(), inp.located(), inp.small("gene_annot"))


def flag_window(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
                unit: str = "auto") -> DataFrame:
    """Annotated scores flagged as inside or outside the gene's cis window."""
    inp = Inputs(spark, root, unit)
    return P.flag_window(inp.genes(), inp.located(), window_size, inp.small("gene_annot"))


def consolidate_lod_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per (dataset, marker, gene) with repeated copies removed."""
    return S.consolidate_lod_scores(read_table(spark, root, "lod_scores"))


def validate_lod_scores(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write score rows by reason, as :func:`quarantine_lod_scores` does; return their counts."""
    return S.lod_score_report(_classified_lod_scores(spark, root, path))


def lod_score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and gene, how many map markers have a score: finds partial shards."""
    inp = Inputs(spark, root)
    return S.lod_score_coverage(inp.table("lod_scores"), inp.markers, inp.small_markers)


# Comparison with an earlier run.

def read_prior_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The earlier run's peak table typed by column name."""
    return type_prior_peaks(read_table(spark, root, "prior_peaks"))


def project_prior_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Gene columns and the earlier max and distal peaks as ``ext_`` anchors."""
    return project_prior_peaks_op(read_prior_peaks(spark, root))


def distinct_prior_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct projected earlier-run rows: the annotation of the comparison."""
    return prior_annotations(read_table(spark, root, "prior_peaks"))


# The peaks of a comparison with an earlier run, in output order.
EXT_PEAKS = ("nearest", "max", "local", "distal", "max_ext", "distal_ext")


def _ext_peaks(spark: SparkSession, root: str, peaks: tuple[str, ...], window_size: float,
               unit: str, earlier_run: str | None = None) -> DataFrame:
    inp = Inputs(spark, root, unit, earlier_run)
    annotations = prior_annotations(inp.table("prior_peaks"))
    return P.peak_summary(inp.table("lod_scores"), inp.markers, annotations, peaks=peaks,
                          window_size=window_size, unit=unit,
                          broadcast_markers=inp.small_markers,
                          broadcast_genes=inp.small("prior_peaks"))


def gene_peaks_ext(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
                   unit: str = "auto", earlier_run: str | None = None) -> DataFrame:
    """Peaks of the earlier run's genes now, plus the best current markers near
    the earlier max and distal peaks.

    The earlier run is the ``prior_peaks`` table, or the CSV shards under
    ``earlier_run``.
    """
    return _ext_peaks(spark, root, EXT_PEAKS, window_size, unit, earlier_run).select(*GENE_PEAKS_EXT_COLUMNS)


def rescore_prior_max(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
                      unit: str = "auto") -> DataFrame:
    """The best current marker near each gene's earlier genome-wide peak."""
    return _ext_peaks(spark, root, ("max_ext",), window_size, unit)


def rescore_prior_distal(spark: SparkSession, root: str, window_size: float = P.DEFAULT_WINDOW,
                         unit: str = "auto") -> DataFrame:
    """The best current marker near each gene's earlier distal peak."""
    return _ext_peaks(spark, root, ("distal_ext",), window_size, unit)


# Checks of the inputs.

def validate_prior_peaks(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write earlier-run rows by reason, as :func:`quarantine_prior_peaks` does; return their counts."""
    return Q.prior_peak_report(_classified_prior_peaks(spark, root, path))


def validate_gene_annot(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, genes with missing positions, off the map, conflicting,
    repeated, or on only one side of the scan."""
    return Q.gene_annot_report(read_table(spark, root, "gene_annot"),
                               read_table(spark, root, "lod_scores"),
                               read_table(spark, root, "marker_map"))


def _classified_lod_scores(spark: SparkSession, root: str, path: str | None) -> DataFrame:
    inp = Inputs(spark, root)
    rows = S.classify_lod_scores(inp.table("lod_scores"), inp.markers, inp.small_markers)
    return write_quarantine(rows, f"{run_dir(spark, 'lod-scores')}/rows" if path is None else path)


def _classified_prior_peaks(spark: SparkSession, root: str, path: str | None) -> DataFrame:
    rows = Q.classify_prior_peaks(read_table(spark, root, "prior_peaks"),
                                  read_table(spark, root, "lod_scores"))
    return write_quarantine(rows, f"{run_dir(spark, 'prior-peaks')}/rows" if path is None else path)


def quarantine_lod_scores(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write score rows by reason into the new folder ``path``; return the ok rows.

    Without ``path`` the rows go to a new folder under the session's shared folder.
    """
    return passed(_classified_lod_scores(spark, root, path))


def quarantine_prior_peaks(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write earlier-run rows by reason into the new folder ``path``; return the ok rows.

    Without ``path`` the rows go to a new folder under the session's shared folder.
    """
    return passed(_classified_prior_peaks(spark, root, path))


def consolidated_lod_scores(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the de-duplicated score table partitioned by dataset and read it back.

    A rerun replaces only the datasets it writes.  Without ``path`` a new
    folder under the session's shared folder is used.
    """
    path = path or run_dir(spark, "lod-scores")
    write_by_dataset(consolidate_lod_scores(spark, root), path, cluster=None)  # each gene is in one task
    return spark.read.schema(LOD_SCORES).parquet(path).select("dataset_id", "marker_id", "gene_id", "lod")


# Reports over the peak tables.

def cis_trans_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, genes with a cis peak and whether the strongest eQTL is cis or trans."""
    return R.cis_trans_summary(gene_peaks(spark, root))


def distal_hotspots(spark: SparkSession, root: str, bin_width: float = 5.0) -> DataFrame:
    """Genome bins where many genes have their distal (trans) peak."""
    return R.distal_hotspots(gene_peaks(spark, root), bin_width)


def prior_recurrence_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, how many of the earlier run's peaks recur now."""
    return R.prior_recurrence_summary(gene_peaks_ext(spark, root))


def max_peak_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance in Mb from each gene's start to its strongest eQTL."""
    return R.max_peak_distance(gene_peaks(spark, root))


# Gene ranges and output shards.

def load_dataset(spark: SparkSession, root: str, dataset_id: str | None = None) -> DataFrame:
    """Expression rows of one dataset (every dataset when none is named), NaN as null."""
    expr = clean_expression(read_table(spark, root, "gene_expression"))
    return expr if dataset_id is None else expr.where(F.col("dataset_id") == F.lit(dataset_id))


def select_gene_range(spark: SparkSession, root: str, dataset_id: str | None = None,
                      first: int | None = None, last: int | None = None) -> DataFrame:
    """Expression rows of genes whose 0-based position lies in ``[first, last]``."""
    return select_gene_range_op(load_dataset(spark, root, dataset_id), first, last)


def synchronized_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes that are both expressed and annotated in a dataset, with their position."""
    expr = read_table(spark, root, "gene_expression")
    annot = read_table(spark, root, "gene_annot").select("dataset_id", "gene_id").distinct()
    return (expr.groupBy("dataset_id", "gene_id").agg(F.min("gene_ord").alias("gene_ord"))
            .join(annot, ["dataset_id", "gene_id"], "left_semi"))


def gene_peaks_range(spark: SparkSession, root: str, dataset_id: str | None = None,
                     first: int | None = None, last: int | None = None,
                     window_size: float = P.DEFAULT_WINDOW, unit: str = "auto") -> DataFrame:
    """gene_peaks over the genes whose position lies in ``[first, last]``.

    Genes of the range are those with expression rows in it; only their
    scores are used, and the start unit vote runs over them alone.  The
    range restriction is applied to the gene dimension, so the score table
    is not filtered by a join of its own.
    """
    inp = Inputs(spark, root, unit)
    keys = (select_gene_range(spark, root, dataset_id, first, last)
            .select("dataset_id", "gene_id").distinct())
    annotations = G.distinct_annotations(
        inp.table("gene_annot").join(keys, ["dataset_id", "gene_id"], "left_semi"))
    scores = inp.table("lod_scores")
    if dataset_id is not None:
        scores = scores.where(F.col("dataset_id") == F.lit(dataset_id))
    return P.peak_summary(scores, inp.markers, annotations, window_size=window_size, unit=unit,
                          broadcast_markers=inp.small_markers,
                          broadcast_genes=inp.small("gene_annot")).select(*GENE_PEAKS_COLUMNS)


def gene_peaks_ext_range(spark: SparkSession, root: str, dataset_id: str | None = None,
                         first: int | None = None, last: int | None = None,
                         window_size: float = P.DEFAULT_WINDOW, unit: str = "auto",
                         earlier_run: str | None = None) -> DataFrame:
    """gene_peaks_ext over the earlier run's genes whose position lies in ``[first, last]``.

    The unit of work of a comparison with an earlier run: genes of the range
    are those with expression rows in it (positions 0-based, inclusive), and
    of those, the ones the earlier run reported.  As in ``gene_peaks_range``
    the range restricts the gene dimension and the start unit vote runs over
    the range's genes alone.
    """
    inp = Inputs(spark, root, unit, earlier_run, dataset_id)
    keys = (select_gene_range(spark, root, dataset_id, first, last)
            .select("dataset_id", "gene_id").distinct())
    annotations = prior_annotations(
        inp.table("prior_peaks").join(keys, ["dataset_id", "gene_id"], "left_semi"))
    scores = inp.table("lod_scores")
    if dataset_id is not None:
        scores = scores.where(F.col("dataset_id") == F.lit(dataset_id))
    return P.peak_summary(scores, inp.markers, annotations, peaks=EXT_PEAKS,
                          window_size=window_size, unit=unit,
                          broadcast_markers=inp.small_markers,
                          broadcast_genes=inp.small("prior_peaks")).select(*GENE_PEAKS_EXT_COLUMNS)


def assign_shards(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Every expressed gene with its output range and shard file name."""
    return assign_shards_op(read_table(spark, root, "gene_expression"), batch_size)


def shard_manifest(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """The expected output files of each dataset: range and gene count per shard."""
    return shard_manifest_op(assign_shards(spark, root, batch_size))


def _refuse_other_ranges(spark: SparkSession, path: str, shards: DataFrame, extended: bool) -> None:
    """Raise if ``path`` holds shards of these datasets with other gene ranges.

    Their genes would be there twice for whoever reads the folder.
    """
    there = written_shards(spark, path)
    if there is not None:
        same_kind = F.endswith("shard", F.lit(".ext.csv")) == F.lit(extended)
        other = there.where(same_kind).join(shards.select("dataset_id").distinct(), "dataset_id", "left_semi").join(
            shards.select("dataset_id", "shard").distinct(), ["dataset_id", "shard"], "left_anti").first()
        if other:
            raise ValueError(f"{path} holds {other.shard} of another batch size; write to a new folder")


def _write_shards(spark: SparkSession, root: str, peaks: DataFrame, extended: bool,
                  batch_size: int, path: str | None, resume: bool, groups: int) -> DataFrame:
    suffix = ".ext.csv" if extended else ".csv"
    shards = assign_shards_op(read_table(spark, root, "gene_expression"), batch_size, suffix)
    labelled = peaks.join(shards.select("dataset_id", "gene_id", "shard"),
                          ["dataset_id", "gene_id"])
    path = path or run_dir(spark, "peak-shards")
    _refuse_other_ranges(spark, path, shards, extended)
    write_peak_shards_op(labelled, path, resume, groups)
    return read_peak_shards(spark, path, extended, shards)


def write_peak_shards(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH,
                      path: str | None = None, resume: bool = False,
                      groups: int = 1) -> DataFrame:
    """Write gene_peaks as one CSV per dataset gene range; return the files read back.

    Shards are committed in ``groups``.  After a stopped run, ``resume`` writes
    only those that are missing.  Another batch size needs a new folder.
    """
    return _write_shards(spark, root, gene_peaks(spark, root), False, batch_size, path, resume, groups)


def write_peak_shards_ext(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH,
                          path: str | None = None, resume: bool = False,
                          groups: int = 1) -> DataFrame:
    """Write gene_peaks_ext as one ``.ext.csv`` per dataset gene range, as :func:`write_peak_shards` does."""
    return _write_shards(spark, root, gene_peaks_ext(spark, root), True, batch_size, path, resume, groups)


def gene_peaks_from_wide(spark: SparkSession, root: str, matrices: list[DataFrame],
                         window_size: float = P.DEFAULT_WINDOW, unit: str = "auto") -> DataFrame:
    """gene_peaks from wide score matrices (one per dataset) instead of long rows."""
    inp = Inputs(spark, root, unit)
    annotations = G.distinct_annotations(inp.table("gene_annot"))
    return P.peak_summary(unpivot_many(matrices), inp.markers, annotations,
                          window_size=window_size, unit=unit,
                          broadcast_markers=inp.small_markers,
                          broadcast_genes=inp.small("gene_annot"), reread=False).select(*GENE_PEAKS_COLUMNS)


# Genome scans from expression, genotypes, covariates and kinship.

def _scan_tables(spark: SparkSession, root: str, dataset_id: str | None = None,
                 first: int | None = None, last: int | None = None):
    """Scan inputs; the genes are those of one dataset and range of positions, if given."""
    expression = load_dataset(spark, root, dataset_id)
    if first is not None:
        expression = expression.where(F.col("gene_ord") >= first)
    if last is not None:
        expression = expression.where(F.col("gene_ord") <= last)
    return (expression, read_table(spark, root, "genoprobs"),
            read_table(spark, root, "mouse_covariates"), read_table(spark, root, "kinship"))


def synchronized_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, the mice usable in a scan."""
    return SC.synchronized_samples(*_scan_tables(spark, root))


def covariate_matrix(spark: SparkSession, root: str, factors=SC.DEFAULT_FACTORS,
                     numerics=()) -> DataFrame:
    """Per mouse, the additive covariate vector of the scan's design."""
    return SC.covariate_matrix(read_table(spark, root, "mouse_covariates"), factors, numerics)


def scan_lods_regression(spark: SparkSession, root: str, factors=SC.DEFAULT_FACTORS,
                         numerics=()) -> DataFrame:
    """LOD of every dataset gene at every genotyped marker by regression."""
    return SC.scan(*_scan_tables(spark, root), mode="ols", factors=factors, numerics=numerics)


def scan_lods_fixed_h2(spark: SparkSession, root: str, h2: float = 0.5,
                       factors=SC.DEFAULT_FACTORS, numerics=()) -> DataFrame:
    """LOD of every dataset gene at every marker under a mixed model with a given h2."""
    return SC.scan(*_scan_tables(spark, root), mode="fixed", h2=h2, factors=factors,
                   numerics=numerics)


def gene_heritability(spark: SparkSession, root: str, factors=SC.DEFAULT_FACTORS,
                      numerics=()) -> DataFrame:
    """Per dataset gene, the REML heritability under genome-wide kinship."""
    fitted, _ = SC.fitted_genes(*_scan_tables(spark, root), mode="mixed", factors=factors, numerics=numerics)
    return SC.heritabilities(fitted).drop("kin_chr")


def scan_lods_mixed(spark: SparkSession, root: str, factors=SC.DEFAULT_FACTORS,
                    numerics=()) -> DataFrame:
    """The project's scan: mixed model with per-gene estimated heritability."""
    return SC.scan(*_scan_tables(spark, root), mode="mixed", factors=factors, numerics=numerics)


def scan_lods_loco(spark: SparkSession, root: str, factors=SC.DEFAULT_FACTORS,
                   numerics=()) -> DataFrame:
    """The mixed-model scan with leave-one-chromosome-out kinship."""
    markers = M.flatten_map(read_table(spark, root, "marker_map"))
    return SC.scan(*_scan_tables(spark, root), markers, mode="mixed", loco=True,
                   factors=factors, numerics=numerics)


def significant_eqtls(spark: SparkSession, root: str, permutations: int = 1000,
                      factors=SC.DEFAULT_FACTORS, numerics=()) -> DataFrame:
    """Permutation p-value of each gene's strongest eQTL and its false discovery rate."""
    return T.significant_eqtls(*_scan_tables(spark, root), permutations=permutations,
                               factors=factors, numerics=numerics)


def mediate_distal_peaks(spark: SparkSession, root: str, factors=SC.DEFAULT_FACTORS, numerics=()) -> DataFrame:
    """The gene that passes on each distal eQTL's effect: it lowers the peak's score most as a covariate."""
    peaks = distal_peak(spark, root).select("dataset_id", "gene_id", "distal_id").distinct()
    return D.mediate_peaks(*_scan_tables(spark, root), materialized(peaks), factors=factors, numerics=numerics)


def peak_allele_effects(spark: SparkSession, root: str, factors=SC.DEFAULT_FACTORS, numerics=()) -> DataFrame:
    """Each founder allele's effect on a gene's expression at its strongest eQTL."""
    peaks = max_peak(spark, root).select("dataset_id", "gene_id", "max_id")
    return E.allele_effects(*_scan_tables(spark, root), materialized(peaks), factors=factors, numerics=numerics)


def _scan_peaks(spark: SparkSession, root: str, annotations: DataFrame, small: bool, extended: bool,
                genes: tuple, loco: bool, window_size: float, unit: str, factors, numerics,
                batch_size: int, path: str | None, resume: bool, groups: int) -> DataFrame:
    """Scan, summarize and write shards; the scores go straight into the peak aggregation."""
    inp = Inputs(spark, root, unit)
    markers = M.flatten_map(inp.table("marker_map")) if loco else None
    lods = SC.scan(*_scan_tables(spark, root, *genes), markers, mode="mixed", loco=loco,
                   factors=factors, numerics=numerics)
    columns = GENE_PEAKS_EXT_COLUMNS if extended else GENE_PEAKS_COLUMNS
    peaks = P.peak_summary(lods, inp.markers, annotations, peaks=EXT_PEAKS if extended else EXT_PEAKS[:4],
                           window_size=window_size, unit=unit, broadcast_markers=inp.small_markers,
                           broadcast_genes=small, reread=False).select(*columns)
    return _write_shards(spark, root, peaks, extended, batch_size, path, resume, groups)


def scan_peaks(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH, loco: bool = False,
               path: str | None = None, dataset_id: str | None = None, first: int | None = None,
               last: int | None = None, window_size: float = P.DEFAULT_WINDOW, unit: str = "auto",
               factors=SC.DEFAULT_FACTORS, numerics=(), resume: bool = False, groups: int = 1) -> DataFrame:
    """Scan genes under the mixed model, report gene_peaks and write them as range shards.

    All genes of all datasets, or those of ``dataset_id`` at positions ``first``
    to ``last``.  Returns the shards read back.  ``resume`` and ``groups`` are
    those of :func:`write_peak_shards`.
    """
    inp = Inputs(spark, root)
    return _scan_peaks(spark, root, G.distinct_annotations(inp.table("gene_annot")),
                       inp.small("gene_annot"), False, (dataset_id, first, last), loco, window_size,
                       unit, factors, numerics, batch_size, path, resume, groups)


def scan_peaks_ext(spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH, loco: bool = False,
                   path: str | None = None, dataset_id: str | None = None, first: int | None = None,
                   last: int | None = None, window_size: float = P.DEFAULT_WINDOW, unit: str = "auto",
                   factors=SC.DEFAULT_FACTORS, numerics=(), earlier_run: str | None = None,
                   resume: bool = False, groups: int = 1) -> DataFrame:
    """:func:`scan_peaks` for datasets with an earlier run, compared with its max and
    distal peaks, written as ``.ext.csv`` shards."""
    inp = Inputs(spark, root, earlier_run=earlier_run, dataset_id=dataset_id)
    return _scan_peaks(spark, root, prior_annotations(inp.table("prior_peaks")),
                       inp.small("prior_peaks"), True, (dataset_id, first, last), loco, window_size,
                       unit, factors, numerics, batch_size, path, resume, groups)
