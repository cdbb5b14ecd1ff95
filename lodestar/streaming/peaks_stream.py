"""gene_peaks kept current while score shards arrive.

Score files appended to a folder are read as a stream.  The per-gene
partial winners of the peak summary are a streaming aggregation whose state
lives in the checkpoint; on each trigger the complete aggregate is finished
against the static annotations and markers and written as a new version of
the result.  Readers take the latest finished version, so they never find the
table missing or half written.  Because every aggregate is a maximum or a set, repeated score
rows in any batch leave the state unchanged, and because the start unit
vote is taken when finishing, the result equals the batch job over all
rows read so far.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators import genes as G
from lodestar.operators import markers as M
from lodestar.operators.peaks import DEFAULT_WINDOW, PeakPlan
from lodestar.plans.sizing import fits_broadcast
from lodestar.schemas import GENE_PEAKS_COLUMNS, LOD_SCORES

# A reader may take this many triggers before its version goes.
KEPT_VERSIONS = 3


def start_gene_peaks_stream(spark: SparkSession, scores_dir: str, marker_map: DataFrame,
                            gene_annot: DataFrame, checkpoint_dir: str, output_path: str, *,
                            window_size: float = DEFAULT_WINDOW, unit: str = "auto",
                            available_now: bool = True,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; every trigger writes a version of the result under ``output_path``.

    ``available_now`` processes every file present and stops; otherwise the
    query keeps running and picks up new files as they land.  Restarting
    with the same ``checkpoint_dir`` resumes without losing or repeating
    rows.  Markers and annotations are broadcast only if a count shows them small.
    Of the versions that this run writes, the last few are kept.
    """
    markers = M.prepared_markers(marker_map, unit)
    annotations = G.distinct_annotations(gene_annot)
    plan = PeakPlan(markers, annotations, window_size=window_size, unit=unit,
                    broadcast_markers=fits_broadcast(markers),
                    broadcast_genes=fits_broadcast(annotations))
    reader = spark.readStream.schema(LOD_SCORES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    scores = reader.parquet(scores_dir)
    state = plan.per_row(scores)

    made: list[str] = []

    def publish(per_row: DataFrame, batch_id: int) -> None:
        # ``finish`` reads the batch three times; keep it instead of re-running the batch.
        per_row.persist()
        try:
            result = plan.finish(per_row).select(*GENE_PEAKS_COLUMNS)
            made.append(f"{output_path}/version={time.time_ns():020d}")
            result.write.parquet(made[-1])
            if len(made) > KEPT_VERSIONS:
                old = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
                old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        finally:
            per_row.unpersist()

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_stream_result(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest finished version of the result."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{output_path}/version=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    latest = max(status.getPath().getParent().toString() for status in found)
    return spark.read.parquet(latest).select(*GENE_PEAKS_COLUMNS)
