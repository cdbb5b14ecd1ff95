"""The genome scan against the worked example and a direct NumPy fit."""

import numpy as np
import pandas as pd
import pytest
from lodestar.plans import jobs
from lodestar.schemas import GENE_EXPRESSION, GENOPROBS, KINSHIP, MOUSE_COVARIATES

VALUES = [1, 2, 3, 4, 3, 4, 5, 6]
P_B = [0, 0, 0, 0, 1, 1, 1, 1]
SEX = ["F", "M", "F", "M", "F", "M", "F", "M"]


def kinship_rows():
    rows = []
    for i in range(8):
        for j in range(8):
            k = 0.5 if i == j else (0.25 if i // 2 == j // 2 else 0.0)
            rows.append((None, f"s{i + 1}", f"s{j + 1}", k))
    return rows


@pytest.fixture(scope="module")
def worked(spark):
    expr = spark.createDataFrame(
        [("D", f"s{i + 1}", "g", 0, float(v)) for i, v in enumerate(VALUES)], GENE_EXPRESSION)
    geno = spark.createDataFrame(
        [("mk", f"s{i + 1}", [1.0 - p, float(p)]) for i, p in enumerate(P_B)], GENOPROBS)
    cov = spark.createDataFrame(
        [(f"s{i + 1}", s, "G8", "chow", "b1", 20.0, 30.0) for i, s in enumerate(SEX)],
        MOUSE_COVARIATES)
    kin = spark.createDataFrame(kinship_rows(), KINSHIP)
    return expr, geno, cov, kin


def _direct_inputs(root):
    expr = pd.read_parquet(f"{root}/gene_expression.parquet")
    geno = pd.read_parquet(f"{root}/genoprobs.parquet")
    cov = pd.read_parquet(f"{root}/mouse_covariates.parquet")
    kin = pd.read_parquet(f"{root}/kinship.parquet")
    return expr, geno, cov, kin


def _direct_fit(expr, geno, cov, kin, dataset, gene, marker, h2):
    """Generalized least squares written out directly, with no rotation."""
    genotyped = set(geno.sample_id)
    related = set(kin.sample_i)
    listed = set(cov.sample_id)
    e = expr[(expr.dataset_id == dataset) & (expr.gene_id == gene)]
    e = e[e.sample_id.isin(genotyped & related & listed) & e.value.notna()]
    c = cov.set_index("sample_id").loc[e.sample_id]
    keep = c.sex.notna().to_numpy()
    e, c = e[keep], c[keep]
    ids = list(e.sample_id)
    levels = sorted(cov.sex.dropna().unique())
    X = np.column_stack([np.ones(len(ids))] + [(c.sex == lv).astype(float) for lv in levels[1:]])
    g = geno[geno.marker_id == marker].set_index("sample_id").loc[ids]
    G = np.stack(g.probs.to_numpy())
    k = kin[kin.chr.isna()].pivot_table(index="sample_i", columns="sample_j", values="k").loc[ids, ids]
    V = h2 * 2 * k.to_numpy() + (1 - h2) * np.eye(len(ids))
    L = np.linalg.cholesky(V)
    y = e.value.to_numpy()
    wy = np.linalg.solve(L, y)

    def rss(A):
        wa = np.linalg.solve(L, A)
        beta = np.linalg.lstsq(wa, wy, rcond=None)[0]
        r = wy - wa @ beta
        return r @ r

    return len(ids) / 2 * np.log10(rss(X) / rss(np.column_stack([X, G])))


def test_fixed_h2_matches_direct_fit(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r.dataset_id, r.gene_id, r.marker_id): r.lod
           for r in jobs.scan_lods_fixed_h2(spark, root, h2=0.3).collect()}
    inputs = _direct_inputs(root)
    keys = sorted(k for k, v in got.items() if v is not None)
    rng = np.random.default_rng(3)
    for i in rng.choice(len(keys), size=12, replace=False):
        d, g, m = keys[i]
        assert got[keys[i]] == pytest.approx(_direct_fit(*inputs, d, g, m, 0.3), rel=1e-6, abs=1e-8)


def test_regression_rows_cover_every_gene_and_marker(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lods = jobs.scan_lods_regression(spark, root)
    expr, geno, _, _ = _direct_inputs(root)
    genes = expr[["dataset_id", "gene_id"]].drop_duplicates().shape[0]
    assert lods.count() == genes * geno.marker_id.nunique()
    assert lods.select("dataset_id", "gene_id", "marker_id").distinct().count() == lods.count()


def _reml(y, X, K, h2):
    V = h2 * 2 * K + (1 - h2) * np.eye(len(y))
    Vi = np.linalg.inv(V)
    XtViX = X.T @ Vi @ X
    beta = np.linalg.solve(XtViX, X.T @ Vi @ y)
    r = y - X @ beta
    n, p = X.shape
    s2 = r @ Vi @ r / (n - p)
    return -0.5 * ((n - p) * np.log(s2) + np.linalg.slogdet(V)[1] + np.linalg.slogdet(XtViX)[1])
