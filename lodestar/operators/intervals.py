"""All peaks of a gene above a threshold, each with its support interval."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.scores import locate_lods
from lodestar.plans.sizing import fits_broadcast
from lodestar.session import materialized

LINE = ["dataset_id", "gene_id", "chr"]


def supported_peaks(lod: np.ndarray, threshold: float, drop: float) -> list[tuple[int, int, int]]:
    """(peak, first, last) places along one chromosome's scores in map order.

    A peak's interval is the unbroken stretch around it that stays within
    ``drop`` of its score, and it is the first of the best scores in there.
    """
    rises = np.append(True, lod[1:] > lod[:-1])
    falls = np.append(lod[:-1] >= lod[1:], True)
    found = []
    for top in np.flatnonzero(rises & falls & (lod >= threshold)):
        below = np.flatnonzero(lod < lod[top] - drop)
        at = np.searchsorted(below, top)
        first = below[at - 1] + 1 if at else 0
        last = below[at] - 1 if at < below.size else lod.size - 1
        if first + lod[first:last + 1].argmax() == top:
            found.append((int(top), int(first), int(last)))
    return found


def _peaks(batches: Iterator[pd.DataFrame], threshold: float, drop: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for line in batch.itertuples(index=False):
            pos = np.asarray(line.pos)
            for top, first, last in supported_peaks(np.asarray(line.lod), threshold, drop):
                inside = pos[first:last + 1]
                below, above = pos[pos < inside.min()], pos[pos > inside.max()]
                rows.append((line.dataset_id, line.gene_id, line.chr, line.marker_ord[top], pos[top], line.lod[top],
                             inside.min(), inside.max(), inside.size,
                             below.max() if below.size else None, above.min() if above.size else None))
        yield pd.DataFrame(rows, columns=[*LINE, "marker_ord", "pos", "lod", "ci_lo", "ci_hi", "n_markers",
                                          "region_lo", "region_hi"]).astype(object)


def qtl_regions(lod_scores: DataFrame, markers: DataFrame, threshold: float = 6.0, drop: float = 1.5,
                  broadcast: bool = True) -> DataFrame:
    """Every peak of every gene with a score of ``threshold`` or more, and its support interval.

    Scores without a positioned marker and missing scores are left out, and
    repeated rows count once.  Along a chromosome, a marker's interval is the
    longest unbroken run around it in which no score is more than ``drop``
    lower; it is a peak if it is the best of its interval (the first in map
    order on ties).  Returns the marker with its ``chr``, ``pos`` in Mb and
    ``lod``, the interval's smallest and largest position ``ci_lo`` and
    ``ci_hi``, and ``n_markers`` in it.  ``region_lo`` and ``region_hi`` are the
    nearest scored positions outside, null if there is none.

    Most genes have no such score on most chromosomes.  Only the lines that have
    one are shuffled, so a task holds one gene's scores on one chromosome.
    """
    located = locate_lods(lod_scores, markers, broadcast).where("lod is not null")
    strong = materialized(located.where(F.col("lod") >= threshold).select(*LINE).distinct())
    strong = F.broadcast(strong) if fits_broadcast(strong) else strong
    lines = located.join(strong, LINE, "left_semi").groupBy(*LINE).agg(
        F.array_sort(F.collect_set(F.struct("marker_ord", "pos", "lod"))).alias("line"))
    found = lines.select(*LINE, "line.marker_ord", "line.pos", "line.lod").mapInPandas(
        partial(_peaks, threshold=threshold, drop=drop),
        "dataset_id string, gene_id string, chr string, marker_ord long, pos double, lod double, "
        "ci_lo double, ci_hi double, n_markers long, region_lo double, region_hi double")
    names = markers.select("marker_ord", "marker_id")
    return found.join(F.broadcast(names) if broadcast else names, "marker_ord").select(
        "dataset_id", "gene_id", "marker_id", "chr", "pos", "lod", "ci_lo", "ci_hi", "n_markers",
        "region_lo", "region_hi")


def qtl_intervals(lod_scores: DataFrame, markers: DataFrame, threshold: float = 6.0, drop: float = 1.5,
                  broadcast: bool = True) -> DataFrame:
    """The peaks of :func:`qtl_regions` with their support intervals only."""
    return qtl_regions(lod_scores, markers, threshold, drop, broadcast).drop("region_lo", "region_hi")
