"""Sources and sinks: schema checks, text peak tables, CSV shards, quarantine."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lodestar.operators import scores
from lodestar.operators.shards import assign_shards
from lodestar.plans import jobs
from lodestar.schemas import GENE_EXPRESSION, SchemaMismatch, peak_schema
from lodestar.sources.prior import read_prior_csv, type_prior_peaks
from lodestar.sources.sinks import read_peak_shards, write_peak_shards
from tests.tables import annot_rows, lod_rows, scaled_map, write_tables


def test_wrong_column_type_is_rejected_before_scoring(spark, tmp_path):
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), gene_annot=annot_rows())
    bad = spark.createDataFrame([("D", "m1", "gA", "1.5")],
                                "dataset_id string, marker_id string, gene_id string, lod string")
    bad.write.parquet(f"{root}/lod_scores.parquet")
    with pytest.raises(SchemaMismatch, match="lod"):
        jobs.gene_peaks(spark, root)


def test_missing_column_is_rejected(spark, tmp_path):
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), gene_annot=annot_rows())
    spark.createDataFrame([("D", "m1", 1.0)], "dataset_id string, marker_id string, lod double") \
        .write.parquet(f"{root}/lod_scores.parquet")
    with pytest.raises(SchemaMismatch, match="gene_id"):
        jobs.max_peak(spark, root)


def test_prior_text_is_typed_by_name(spark):
    # Made-up earlier-run rows: malformed numbers, NA and empty cells, digit chromosomes.
    text = spark.createDataFrame(
        [("D", "g1", "NA", "7", "1.25e+01", "m", "7", "n/a", ""),
         ("D", "g2", "", "X", "3.", "NA", "11", "-2", "+4.5")],
        "dataset_id string, gene_id string, symbol string, chr_gene string, start string, "
        "max_id string, max_chr string, max_pos string, max_lod string")
    text = text.withColumn("distal_id", F.lit("d")).withColumn("distal_chr", F.col("max_chr")) \
        .withColumn("distal_pos", F.lit(".5")).withColumn("distal_lod", F.lit("1e3"))
    text = text.select(*reversed(text.columns))
    rows = {r.gene_id: r for r in type_prior_peaks(text).collect()}
    assert rows["g1"].start == 12.5 and rows["g1"].max_pos is None and rows["g1"].max_lod is None
    assert rows["g1"].chr_gene == "7" and rows["g1"].symbol is None
    assert rows["g2"].start == 3.0 and rows["g2"].max_pos == -2.0 and rows["g2"].max_lod == 4.5
    assert rows["g2"].max_id is None and rows["g2"].distal_pos == 0.5
    assert rows["g2"].nearest_id is None


def test_prior_without_required_column_fails(spark):
    text = spark.createDataFrame([("D", "g1")], "dataset_id string, gene_id string")
    with pytest.raises(SchemaMismatch, match="max_pos"):
        type_prior_peaks(text)


def test_shards_round_trip_nulls_and_text(spark, tmp_path):
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=lod_rows(),
                        gene_annot=annot_rows())
    peaks = jobs.gene_peaks(spark, root).withColumn("shard", F.lit("D_1_4.csv"))
    out = str(tmp_path / "shards")
    write_peak_shards(peaks, out)
    back = read_peak_shards(spark, out)
    key = lambda r: r["gene_id"]
    assert sorted(back.collect(), key=key) == sorted(peaks.collect(), key=key)
    folder = f"{out}/dataset_id=D/shard=D_1_4.csv"
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{folder}/{files[0]}") as fh:
        header = fh.readline().strip().split(",")
        body = fh.read()
    assert header == [c for c in peak_schema().fieldNames() if c != "dataset_id"] and len(header) == 20
    assert ",NA," in body
    write_peak_shards(peaks.where("gene_id = 'gA'"), out)
    assert read_peak_shards(spark, out).count() == 1


def test_prior_csv_reads_shards_written_here(spark, tmp_path):
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=lod_rows(),
                        gene_annot=annot_rows())
    peaks = jobs.gene_peaks(spark, root).withColumn("shard", F.lit("D_1_4.csv"))
    out = str(tmp_path / "prior")
    write_peak_shards(peaks, out)
    prior = read_prior_csv(spark, out)
    got = {r.gene_id: (r.max_id, r.max_pos, r.distal_chr) for r in prior.collect()}
    want = {r.gene_id: (r.max_id, r.max_pos, r.distal_chr) for r in peaks.collect()}
    assert got == want


def test_shards_of_an_earlier_run_can_be_compared_with(spark, tmp_path):
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=lod_rows("007"),
                        gene_annot=annot_rows("007"))
    out = str(tmp_path / "earlier")
    write_peak_shards(jobs.gene_peaks(spark, root).withColumn("shard", F.lit("007_1_4.csv")), out)
    rows = {r.gene_id: r for r in jobs.gene_peaks_ext(spark, root, earlier_run=out).collect()}
    # The scores are the same, so each earlier peak is found again where it was.
    assert {g: (r.dataset_id, r.max_id_ext) for g, r in rows.items() if g in ("gA", "gC")} == {
        "gA": ("007", "m5"), "gC": ("007", "m8")}
    assert all(r.max_lod_ext == r.max_lod for r in rows.values())


def test_shard_names(spark):
    expr = spark.createDataFrame(
        [("1 odd/set", "s", f"g{i}", i, 1.0) for i in range(0, 250, 7)] +
        [("dataset.v2", "s", "h", 0, 1.0), ("dataset.v2", "s", "h", 5, 1.0)], GENE_EXPRESSION)
    rows = {(r.dataset_id, r.gene_id): r for r in assign_shards(expr, 100).collect()}
    assert rows[("1 odd/set", "g0")].shard == "X1.odd.set_1_36.csv"
    assert rows[("1 odd/set", "g245")].first == 201 and rows[("1 odd/set", "g245")].last == 36
    assert rows[("dataset.v2", "h")].shard == "dataset.v2_1_1.csv"


def test_quarantine_keeps_every_row(spark, tmp_path, data_dir):
    root = f"{data_dir}/odd"
    ok = jobs.quarantine_lod_scores(spark, root, str(tmp_path / "q"))
    bad = spark.read.parquet(str(tmp_path / "q")).where("reason <> 'ok'")
    total = spark.read.parquet(f"{root}/lod_scores.parquet").count()
    assert ok.count() + bad.agg(F.sum("copies")).first()[0] == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "unmapped_marker", "missing_lod", "duplicate"}


def test_repeated_row_stays_two_classified_rows(spark):
    """A row repeated many times becomes one ok row and one duplicate row with a count."""
    from lodestar.operators.scores import classify_lod_scores

    markers = spark.createDataFrame([("m1", "1", 3.0, 0), ("m2", "1", 4.0, 1)],
                                    "marker_id string, chr string, pos double, marker_ord long")
    rows = [("D", "m1", "g", 2.5)] * 5000 + [("D", "m2", "g", float("nan")), ("D", "mx", "g", 1.0)]
    scores = spark.createDataFrame(rows, "dataset_id string, marker_id string, gene_id string, lod double")
    got = sorted((r.marker_id, r.reason, r.copies) for r in classify_lod_scores(scores, markers).collect())
    assert got == [("m1", "duplicate", 4999), ("m1", "ok", 1), ("m2", "missing_lod", 1),
                   ("mx", "unmapped_marker", 1)]


def _shard_rows(spark, n, size):
    """``n`` genes of dataset 007 with symbols that CSV readers like to change."""
    from lodestar.schemas import peak_schema

    texts = [" Abc ", "", "a,b", 'say "x"', "plain"]
    rows = [{"dataset_id": "007", "gene_id": f"g{i}", "symbol": texts[i % 5], "start": float(i),
             "shard": f"X007_{i // size * size + 1}_{min(n, i // size * size + size)}.csv"} for i in range(n)]
    schema = peak_schema().add("shard", "string")
    return spark.createDataFrame([tuple(r.get(f, None) for f in schema.names) for r in rows], schema)


def test_shards_keep_text_and_ignore_other_ranges(spark, tmp_path):
    out = str(tmp_path / "s")
    write_peak_shards(_shard_rows(spark, 12, 6), out)
    new = _shard_rows(spark, 12, 4)
    write_peak_shards(new, out)
    back = read_peak_shards(spark, out, manifest=new)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_stopped_shard_run_resumes(spark, tmp_path):
    out = str(tmp_path / "s")
    rows = _shard_rows(spark, 12, 4)
    write_peak_shards(rows.where("shard = 'X007_5_8.csv'"), out)
    before = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(out) for f in fs if f[-4:] == ".csv"}
    write_peak_shards(rows, out, resume=True, groups=2)
    after = {f for _, _, fs in os.walk(out) for f in fs if f[-4:] == ".csv"}
    assert set(before) <= after and len(after) == 3
    assert read_peak_shards(spark, out).count() == 12


def test_consolidated_scores_keep_text_ids_and_empty_tables(spark, tmp_path):
    root = write_tables(spark, tmp_path, lod_scores=[("007", "m1", "g", 1.0)] * 2)
    got = jobs.consolidated_lod_scores(spark, root, str(tmp_path / "c")).collect()
    assert [tuple(r) for r in got] == [("007", "m1", "g", 1.0)]
    empty = write_tables(spark, tmp_path, lod_scores=[])
    assert jobs.consolidated_lod_scores(spark, empty, str(tmp_path / "e")).collect() == []


def test_validation_writes_the_rows_it_counts(spark, tmp_path):
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=[
        ("D", "m1", "g", 1.0), ("D", "m1", "g", 1.0), ("D", "m2", "g", None), ("D", "zz", "h", 2.0)])
    report = jobs.validate_lod_scores(spark, root, str(tmp_path / "v")).collect()
    assert sorted(tuple(r) for r in report) == [
        ("D", "duplicate", 1, 1), ("D", "missing_lod", 1, 1), ("D", "ok", 1, 1), ("D", "unmapped_marker", 1, 1)]
    bad = spark.read.parquet(str(tmp_path / "v")).where("reason <> 'ok'")
    assert {(r.marker_id, r.reason) for r in bad.collect()} == {
        ("m1", "duplicate"), ("m2", "missing_lod"), ("zz", "unmapped_marker")}


def test_shard_jobs_resume_and_refuse_other_ranges(spark, tmp_path):
    genes = ["gA", "gB", "gC", "gD", "gF"]
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=lod_rows(), gene_annot=annot_rows(),
                        gene_expression=[("D", "s1", g, i, 1.0) for i, g in enumerate(genes)])
    whole = sorted(map(tuple, jobs.write_peak_shards(spark, root, 2, str(tmp_path / "whole")).collect()))
    out = str(tmp_path / "stopped")
    # The run stopped after its first shard.
    write_peak_shards(jobs.gene_peaks(spark, root).where("gene_id in ('gA', 'gB')").withColumn(
        "shard", F.lit("D_1_2.csv")), out)
    first = next(Path(out).glob("dataset_id=D/shard=D_1_2.csv/part-*.csv"))
    before = first.stat().st_mtime_ns
    assert sorted(map(tuple, jobs.write_peak_shards(spark, root, 2, out, resume=True, groups=2).collect())) == whole
    assert first.stat().st_mtime_ns == before
    assert sorted(map(tuple, jobs.write_peak_shards(spark, root, 2, out).collect())) == whole
    with pytest.raises(ValueError, match="another batch size"):
        jobs.write_peak_shards(spark, root, 3, out)


def test_first_job_of_a_plain_local_session(spark, tmp_path):
    """Without any Spark configuration, jobs share one private folder."""
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=lod_rows(), gene_annot=annot_rows())
    code = ("from lodestar.session import build_session, shared_dir\nfrom lodestar.plans import jobs\n"
            f"spark = build_session('local[2]')\nprint(jobs.gene_peaks(spark, {root!r}).count())\n"
            "assert shared_dir(spark) == shared_dir(spark)")
    (tmp_path / "conf").mkdir()
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": str(Path(__file__).parents[1])}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.split()[-1] == "4"


def test_consolidation_holds_few_rows_in_each_task(spark, tmp_path, monkeypatch):
    """Tasks grow in number with the rows, which are shuffled once; copies, nulls and NaN are kept as before."""
    monkeypatch.setattr(scores, "TASK_ROWS", 10)
    rows = [("D", f"m{m}", f"g{g}", float(m * g)) for m in range(5) for g in range(8)]
    rows += rows[:9] + [("D", "m0", "nan", float("nan")), ("D", "m0", "null", None), ("E", "m0", None, 1.0),
                        ("E", None, "g", 2.0), ("E", None, "g", 2.0)]
    root = write_tables(spark, tmp_path, lod_scores=rows)
    plan = jobs.consolidate_lod_scores(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(dataset_id" in plan
    written = jobs.consolidated_lod_scores(spark, root, str(tmp_path / "scores"))
    want = {(d, m, g, None if lod != lod else lod) for d, m, g, lod in rows}
    assert sorted(map(str, map(tuple, written.collect()))) == sorted(map(str, want))
    assert jobs.consolidate_lod_scores(spark, root).rdd.getNumPartitions() == 6
    files = written.select("dataset_id", "gene_id", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("dataset_id", "gene_id").distinct().count()
