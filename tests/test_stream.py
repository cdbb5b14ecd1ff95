"""The streaming peak job: stopped half way, restarted with more files, equal to the batch job."""

from lodestar.plans import jobs
from lodestar.schemas import LOD_SCORES
from lodestar.sources.tables import read_table
from lodestar.streaming.peaks_stream import read_stream_result, start_gene_peaks_stream
from tests.tables import annot_rows, lod_rows, scaled_map, write_tables


def test_restart_with_more_files_gives_the_batch_result(spark, tmp_path):
    rows = lod_rows()
    root = write_tables(spark, tmp_path, marker_map=scaled_map(), lod_scores=rows, gene_annot=annot_rows())
    source, state, out = (str(tmp_path / d) for d in ("scores", "state", "peaks"))

    def advance(part):
        spark.createDataFrame(part, LOD_SCORES).coalesce(1).write.mode("append").parquet(source)
        start_gene_peaks_stream(spark, source, read_table(spark, root, "marker_map"),
                                read_table(spark, root, "gene_annot"), state, out).awaitTermination()
        return {r.gene_id: r for r in read_stream_result(spark, out).collect()}

    # m5, the strongest marker of gA, arrives after the restart.
    first = [r for r in rows if r[1] < "m5"]
    assert advance(first)["gA"].max_id == "m4"
    second = advance([r for r in rows if r not in first] + first[:3])
    assert second["gA"].max_id == "m5"
    # A version that is still being written has no mark of success yet.
    (tmp_path / "peaks" / f"version={'9' * 20}").mkdir()
    assert second == {r.gene_id: r for r in read_stream_result(spark, out).collect()}
    assert second == {r.gene_id: r for r in jobs.gene_peaks(spark, root).collect()}
