"""Support intervals, permutation tests, mediation and allele effects against plain recomputation."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators import effects, intervals
from lodestar.plans import jobs
from lodestar.schemas import GENE_EXPRESSION, GENOPROBS, KINSHIP, LOD_SCORES, MOUSE_COVARIATES


def plain_intervals(lod, threshold, drop):
    out = []
    for i, top in enumerate(lod):
        first = last = i
        while first > 0 and lod[first - 1] >= top - drop:
            first -= 1
        while last < len(lod) - 1 and lod[last + 1] >= top - drop:
            last += 1
        inside = lod[first:last + 1]
        if top >= threshold and first + inside.index(max(inside)) == i:
            out.append((i, first, last))
    return out


def test_supported_peaks_equal_brute_force():
    rng = random.Random(2)
    for _ in range(3000):
        lod = [float(rng.randrange(12)) for _ in range(rng.randrange(1, 30))]
        want = plain_intervals(lod, 6, 1.5)
        assert intervals.supported_peaks(np.array(lod), 6, 1.5) == want
        inside = [i for _, first, last in want for i in range(first, last + 1)]
        assert len(inside) == len(set(inside))


def test_qtl_intervals_skip_missing_scores_and_repeated_rows(spark):
    line = [7.0, None, 6.0, float("nan"), 5.0, 9.0, 9.0, 1.0, 6.5, 2.0]
    rows = [("D", f"m{i}", "g", lod) for i, lod in enumerate(line)] * 2
    rows += [("D", "pseudo", "g", 99.0), ("D", "m0", "weak", 5.9)]
    markers = spark.createDataFrame([(f"m{i}", "1", float(abs(i - 6)), i) for i in range(10)],
                                    "marker_id string, chr string, pos double, marker_ord long")
    found = intervals.qtl_intervals(spark.createDataFrame(rows, LOD_SCORES), markers).orderBy("marker_id").collect()
    assert [tuple(r)[2:] for r in found] == [("m0", "1", 6.0, 7.0, 4.0, 6.0, 2), ("m5", "1", 1.0, 9.0, 0.0, 1.0, 2),
                                             ("m8", "1", 2.0, 6.5, 2.0, 2.0, 1)]


def test_strongest_peak_is_among_the_intervals(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = jobs.qtl_intervals(spark, root).select("dataset_id", "gene_id", F.col("marker_id").alias("max_id"))
    strong = jobs.max_peak(spark, root).where("max_lod >= 6").select(found.columns)
    assert strong.count() > 0 and strong.exceptAll(found).count() == 0


@pytest.fixture(scope="module")
def mice(spark):
    """Made-up mice, with a missing value, a missing sex and a gene that repeats another."""
    rng = np.random.default_rng(8)
    ids = [f"s{i:02d}" for i in range(24)]
    probs = rng.dirichlet(np.full(4, 0.3), size=(12, 24))
    probs[:, :, 3] = 0
    probs /= probs.sum(axis=2, keepdims=True)
    values = rng.normal(size=(7, 24))
    values[0] += 3 * probs[4, :, 0]
    values[1] = -2 * values[0] + 1
    values[2] += 2 * values[0]
    values[3] = 5.0
    values[4, :4] = np.nan
    sex = [None if i == 9 else "FM"[i % 2] for i in range(24)]
    tables = (
        spark.createDataFrame([("D", s, f"g{g}", g, float(values[g, i])) for g in range(7) for i, s in enumerate(ids)],
                              GENE_EXPRESSION),
        spark.createDataFrame([(f"m{m:02d}", s, probs[m, i].tolist()) for m in range(12) for i, s in enumerate(ids)],
                              GENOPROBS),
        spark.createDataFrame([(s, sex[i], "G8", "chow", "b1", 20.0, 30.0) for i, s in enumerate(ids)],
                              MOUSE_COVARIATES),
        spark.createDataFrame([(None, a, b, 0.5 if a == b else 0.25 * (i // 4 == j // 4))
                               for i, a in enumerate(ids) for j, b in enumerate(ids)], KINSHIP))
    design = np.column_stack([np.ones(24), [x == "M" for x in sex]]).astype(float)
    return tables, ids, probs, values, design, np.array([x is not None for x in sex])
