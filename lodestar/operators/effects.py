"""Founder allele effects of each gene at its strongest eQTL."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators import scan as SC
from lodestar.operators.linalg import RANK_TOL, ZERO_RSS, column_basis
from lodestar.session import materialized

SCHEMA = "dataset_id string, gene_id string, max_id string, n long, effects array<double>"


def least_effects(trait: np.ndarray, design: np.ndarray, genotypes: np.ndarray) -> np.ndarray | None:
    """The smallest coefficients of ``genotypes`` in a least-squares fit together with ``design``.

    All are already weighted.  None where the fit gives no score.
    """
    plain = column_basis(design)
    rest = trait - plain @ (plain.T @ trait)
    if np.isnan(genotypes).any() or rest @ rest <= ZERO_RSS * max(float(trait @ trait), 1e-300):
        return None
    left, size, right = np.linalg.svd(genotypes - plain @ (plain.T @ genotypes), full_matrices=False)
    full = size ** 2 > RANK_TOL * max(size[0] ** 2, 1.0)
    if trait.size <= plain.shape[1] + full.sum():
        return None
    return right[full].T @ (left[:, full].T @ rest / size[full])


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by dataset: its mice, if they have a kinship matrix, then its genes at their peaks."""
    dataset, mice = None, None
    for batch in batches:
        rows = []
        for rec in batch.itertuples(index=False):
            if rec.kind == SC.MICE:
                dataset, mice = rec.dataset_id, SC._Mice(rec.gidx, rec.x, rec.ut, rec.lam)
                continue
            effects = None
            if dataset == rec.dataset_id and rec.probs is not None and not np.isnan(rec.h2):
                genotypes = np.asarray(rec.probs, dtype=float).reshape(-1, int(rec.alleles))[mice.gidx]
                trait = np.asarray(rec.y, dtype=float)
                used = ~np.isnan(trait)
                if not np.isnan(genotypes[used]).any():
                    weight = mice.weights(np.array([rec.h2])).T
                    effects = least_effects(weight[:, 0] * mice.rotated(np.where(used, trait, 0.0)),
                                            weight * mice.covariates(used),
                                            weight * mice.rotated(np.nan_to_num(genotypes)))
            rows.append((rec.dataset_id, rec.gene_id, rec.max_id, int(rec.n), effects))
        yield pd.DataFrame(rows, columns=["dataset_id", "gene_id", "max_id", "n", "effects"])


def allele_effects(expression: DataFrame, genoprobs: DataFrame, covariates: DataFrame, kinship: DataFrame,
                   peaks: DataFrame, *, factors=SC.DEFAULT_FACTORS, numerics=(), gene_block: int = 64) -> DataFrame:
    """How much each founder allele raises or lowers a gene's expression at a given marker.

    ``peaks`` has ``dataset_id``, ``gene_id`` and ``max_id``.  The fit is the mixed
    model of the scan, with the gene's own heritability.  Returns one row per peak
    of an expressed gene, with ``n`` used mice and one of the ``effects`` for each
    founder.  Of equally good coefficients the smallest are taken, so they sum to
    zero and a founder that no used mouse carries has none.  ``effects`` is null
    where the scan has no score.  All genes of a dataset share one eigensystem,
    of which each task takes a copy, and each gene gets the genotypes of its peak.
    """
    parts = SC.tile_partitions(expression.sparkSession)
    fitted, gidx = SC.fitted_genes(expression, genoprobs, covariates, kinship, mode="mixed", factors=factors,
                                   numerics=numerics, gene_block=gene_block)
    fitted = materialized(fitted)
    peaks = peaks.where("max_id is not null")
    vectors = SC.marker_vectors(genoprobs, gidx, peaks.select(F.col("max_id").alias("marker_id")))
    genes = fitted.where(F.col("kind") == SC.GENES).select(
        "dataset_id", "h2", "n", "ys", (F.size("ys") / F.size("gene_ids")).cast("int").alias("size"),
        F.posexplode("gene_ids").alias("k", "gene_id")).select(
        "dataset_id", "gene_id", F.col("h2")[F.col("k")].alias("h2"), F.col("n")[F.col("k")].alias("n"),
        F.slice("ys", F.col("k") * F.col("size") + 1, F.col("size")).alias("y"))
    shares = F.broadcast(fitted.where(F.col("kind") == SC.GENES).groupBy("dataset_id").agg(
        F.sum(F.size("gene_ids")).alias("_n")).select("dataset_id", F.ceil(
            F.lit(parts) * F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("shares")))
    sites = genes.join(peaks, ["dataset_id", "gene_id"]).join(shares, "dataset_id").join(
        vectors, F.col("max_id") == F.col("marker_id"), "left").select(
        "dataset_id", F.pmod(F.xxhash64("gene_id"), "shares").alias("share"), F.lit(SC.GENES).alias("kind"),
        "gene_id", "max_id", "n", "h2", "y", "alleles", "probs")
    mice = fitted.where(F.col("kind") == SC.MICE).join(shares, "dataset_id").select(
        "dataset_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), "kind",
        "gidx", "x", "ut", "lam")
    return mice.unionByName(sites, allowMissingColumns=True).repartition(parts, "dataset_id", "share").sortWithinPartitions(
        "dataset_id", "kind").mapInPandas(_fit, SCHEMA)
