"""The worked peak example and its variations, checked cell by cell."""

import pytest
from pyspark.sql import functions as F

from lodestar.operators import peaks
from lodestar.operators.genes import distinct_annotations
from lodestar.operators.peaks import PeakPlan
from lodestar.plans import jobs
from tests.tables import annot_rows, lod_rows, prior_rows, scaled_map, write_tables


def peaks_by_gene(df, peak):
    return {r["gene_id"]: (r[f"{peak}_id"], r[f"{peak}_lod"]) for r in df.collect()}


def run(spark, tmp_path, fn=jobs.gene_peaks, map_rows=None, lods=None, annot=None, prior=None,
        **kw):
    tables = dict(marker_map=map_rows or scaled_map(), lod_scores=lods or lod_rows(),
                  gene_annot=annot or annot_rows())
    if prior is not None:
        tables["prior_peaks"] = prior
    return fn(spark, write_tables(spark, tmp_path, **tables), **kw)


def test_sorted_scores_carry_no_text(spark, tmp_path):
    """Scores are grouped by the number of their gene's row, so a task's sort holds numbers only."""
    inp = jobs.Inputs(spark, write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=lod_rows(),
                                          gene_annot=annot_rows()))
    plan = PeakPlan(inp.markers, distinct_annotations(inp.table("gene_annot")))
    rows = plan.dimension.withColumn("_row", F.monotonically_increasing_id())
    assert "string" not in dict(plan.facts(inp.table("lod_scores"), rows, ["_row"]).dtypes).values()


def test_only_the_highest_scores_are_sorted(spark, tmp_path, monkeypatch):
    """A first pass over all scores needs no sort; the second sorts those that may be peaks."""
    stored = []

    def store(df):
        stored.append(df)
        return df.checkpoint(eager=True)

    inp = jobs.Inputs(spark, write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=lod_rows(),
                                          gene_annot=annot_rows()))
    plan = PeakPlan(inp.markers, distinct_annotations(inp.table("gene_annot")))
    monkeypatch.setattr(peaks, "materialized", store)
    twice = plan.stored_per_row(inp.table("lod_scores"))
    assert "SortAggregate" not in stored[1]._jdf.queryExecution().executedPlan().toString()
    once = plan.stored_per_row(inp.table("lod_scores"), reread=False)
    assert sorted(map(repr, twice.select(once.columns).collect())) == sorted(map(repr, once.collect()))


def test_base_case(spark, tmp_path):
    df = run(spark, tmp_path)
    rows = {r["gene_id"]: r for r in df.collect()}
    assert set(rows) == {"gA", "gB", "gC", "gD"}
    assert peaks_by_gene(df, "nearest") == {"gA": ("m3", 3.0), "gB": ("m1", 6.0),
                                            "gC": ("m7", 4.0), "gD": (None, None)}
    assert peaks_by_gene(df, "max") == {"gA": ("m5", 9.0), "gB": ("m1", 6.0),
                                        "gC": ("m8", 8.0), "gD": ("m8", 3.0)}
    assert peaks_by_gene(df, "local") == {"gA": ("m4", 5.0), "gB": ("m1", 6.0),
                                          "gC": (None, None), "gD": (None, None)}
    assert peaks_by_gene(df, "distal") == {"gA": ("m5", 9.0), "gB": ("m6", 6.0),
                                           "gC": ("m8", 8.0), "gD": ("m8", 3.0)}
    assert rows["gA"]["symbol"] == "GA" and rows["gA"]["chr_gene"] == "1"
    assert rows["gA"]["max_chr"] == "1" and rows["gA"]["max_pos"] == 12.75
    assert df.columns[:5] == ["dataset_id", "gene_id", "symbol", "chr_gene", "start"]


def test_base_pair_inputs_give_the_same_peaks(spark, tmp_path):
    mb = run(spark, tmp_path).collect()
    bp = run(spark, tmp_path, map_rows=scaled_map(1e6), annot=annot_rows(scale=1e6)).collect()
    key = lambda r: r["gene_id"]
    assert sorted(mb, key=key) == sorted(bp, key=key)


def test_one_small_marker_keeps_the_map_in_base_pairs(spark, tmp_path):
    df = run(spark, tmp_path, fn=jobs.normalize_marker_units,
             map_rows=scaled_map(1e6, first_pos=200000.0))
    pos = {r["marker_id"]: r["pos"] for r in df.collect()}
    assert pos["m1"] == 200000.0 and pos["m5"] == 12.75e6


def test_only_mitochondrial_genes_are_divided(spark, tmp_path):
    lods = [r for r in lod_rows() if r[2] == "gD"]
    df = run(spark, tmp_path, fn=jobs.normalize_gene_units, lods=lods)
    assert [r["start"] for r in df.collect()] == [0.005 / 1e6]


def test_equidistant_nearest_goes_to_lower_map_order(spark, tmp_path):
    annot = [r if r[1] != "gC" else r[:4] + (20.0,) + r[5:] for r in annot_rows()]
    assert peaks_by_gene(run(spark, tmp_path, annot=annot), "nearest")["gC"] == ("m6", 3.0)


def test_lower_window_edge_is_inclusive(spark, tmp_path):
    df = run(spark, tmp_path, lods=lod_rows(overrides={("m2", "gA"): 7.0}))
    assert peaks_by_gene(df, "local")["gA"] == ("m2", 7.0)


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_scores_never_win(spark, tmp_path, missing):
    df = run(spark, tmp_path, lods=lod_rows(overrides={("m4", "gA"): missing}))
    assert peaks_by_gene(df, "local")["gA"] == ("m2", 4.0)


def test_nearest_without_a_score_row_keeps_its_id(spark, tmp_path):
    row = [r for r in run(spark, tmp_path, lods=lod_rows(drop={("m3", "gA")})).collect()
           if r["gene_id"] == "gA"][0]
    assert row["nearest_id"] == "m3"
    assert (row["nearest_chr"], row["nearest_pos"], row["nearest_lod"]) == (None, None, None)


def test_repeated_annotation_gives_one_row(spark, tmp_path):
    annot = annot_rows() + [annot_rows()[0]]
    assert run(spark, tmp_path, annot=annot).where("gene_id = 'gA'").count() == 1


def test_second_annotation_pools_windows(spark, tmp_path):
    annot = annot_rows(extra=[("gA", "1", 13.0)])
    rows = run(spark, tmp_path, annot=annot).where("gene_id = 'gA'").collect()
    assert sorted(r["nearest_id"] for r in rows) == ["m3", "m5"]
    assert {(r["local_id"], r["local_lod"]) for r in rows} == {("m5", 9.0)}
    assert {(r["distal_id"], r["distal_lod"]) for r in rows} == {("m5", 9.0)}


def test_null_start_has_no_window(spark, tmp_path):
    annot = [r if r[1] != "gA" else r[:4] + (None,) + r[5:] for r in annot_rows()]
    row = run(spark, tmp_path, annot=annot).where("gene_id = 'gA'").collect()[0]
    assert row["nearest_id"] is None and row["local_id"] is None
    assert (row["distal_id"], row["distal_lod"]) == ("m5", 9.0)


def test_window_size_is_a_parameter(spark, tmp_path):
    df = run(spark, tmp_path, window_size=6.0)
    assert peaks_by_gene(df, "local")["gA"] == ("m5", 9.0)
    assert peaks_by_gene(df, "distal")["gA"] == ("m6", 2.0)


def test_comparison_with_an_earlier_run(spark, tmp_path):
    df = run(spark, tmp_path, fn=jobs.gene_peaks_ext, prior=prior_rows())
    rows = {r["gene_id"]: r for r in df.collect()}
    got = {g: ((r["max_id_ext"], r["max_lod_ext"]), (r["distal_id_ext"], r["distal_lod_ext"]))
           for g, r in rows.items()}
    assert got == {"gA": (("m2", 4.0), ("m5", 9.0)), "gB": (("m7", 6.0), ("m7", 6.0)),
                   "gC": ((None, None), (None, None)), "gD": (("m1", 2.0), ("m1", 2.0))}
    assert rows["gA"]["max_id"] == "m5"


def test_genes_missing_from_the_earlier_run_give_no_row(spark, tmp_path):
    prior = [r for r in prior_rows() if r[1] != "gB"]
    df = run(spark, tmp_path, fn=jobs.gene_peaks_ext, prior=prior)
    assert sorted(r["gene_id"] for r in df.collect()) == ["gA", "gC", "gD"]


def test_peak_identities(spark, tmp_path):
    for r in run(spark, tmp_path).collect():
        best = max([x for x in (r["local_lod"], r["distal_lod"]) if x is not None], default=None)
        assert r["max_lod"] == best
