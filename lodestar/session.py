"""Session helpers: a tuned SparkSession and the shared folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job in the package relies on.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lodestar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured for the package's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``, or else from the checkpoint folder
    that the session was given.  Only a local session without either gets a
    fresh private folder as its checkpoint folder, so later calls agree.  A
    cluster session without it is an error: a machine-local folder is not
    visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    given = spark.sparkContext.getCheckpointDir()
    if given:
        return given.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder that every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodestar-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def light_batches(spark: SparkSession) -> None:
    """Send rows to Python tasks in batches of ``lodestar.scan.batchBytes`` (16 MB).

    Rows that hold a block of genotypes take megabytes.  If every core of an
    executor fills a batch of the usual size, its off-heap memory runs out.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", spark.conf.get("lodestar.scan.batchBytes", "16m"))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a shared folder to write to."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialized(df):
    """``df`` written once to the shared checkpoint folder and read back.

    Used for small derived tables that a plan reads several times: Catalyst
    prunes each reader down to different columns, so the readers' exchanges
    are not reused and the (large) input would otherwise be scanned once per
    reader.  The checkpoint also cuts the lineage, so a lost executor costs a
    re-read of the written files rather than a re-run of the whole input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
