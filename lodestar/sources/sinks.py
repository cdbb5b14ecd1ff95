"""Writers: CSV peak shards, dataset-partitioned tables and quarantine tables.

All writers use Spark's file sources with dynamic partition overwrite, so a
rerun replaces exactly the partitions (shards, datasets) it writes and
leaves the others alone, and a job that stopped half way leaves no partial
partition behind: files are committed when the job commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.schemas import peak_schema
from lodestar.session import materialized

NULL_TEXT = "NA"


def write_peak_shards(peaks: DataFrame, path: str, resume: bool = False, groups: int = 1) -> None:
    """Write a peak table with a ``shard`` column as one CSV file per dataset and shard.

    Files lie under ``<path>/dataset_id=<id>/shard=<name>/`` with a header of
    the peak columns in order (the dataset is in the folder name); nulls are
    written ``NA``.  Each shard's rows are written by a single task into a
    single file.  The shards are committed in ``groups``; after a stopped run,
    ``resume`` leaves out those that are finished.  Otherwise a rerun replaces
    the shards it writes.
    """
    spark = peaks.sparkSession
    done = written_shards(spark, path) if resume else None
    if done is not None:
        peaks = peaks.join(done, ["dataset_id", "shard"], "left_anti").select(peaks.columns)
    for group in range(groups):
        part = peaks.where(F.pmod(F.xxhash64("dataset_id", "shard"), F.lit(groups)) == group)
        (part.repartition("dataset_id", "shard")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("header", True).option("nullValue", NULL_TEXT).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .partitionBy("dataset_id", "shard").csv(path))


def written_shards(spark: SparkSession, path: str) -> DataFrame | None:
    """``dataset_id`` and ``shard`` of the finished shards under ``path``; None without any."""
    if not _exists(spark, path):
        return None
    rows = spark.read.schema("gene_id string, dataset_id string, shard string").csv(path)
    return materialized(rows.select("dataset_id", "shard").distinct())


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a writer has put any partition under ``path``, on whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and any(
        "=" in status.getPath().getName() for status in files.listStatus(folder))


def read_peak_shards(spark: SparkSession, path: str, extended: bool = False,
                     manifest: DataFrame | None = None) -> DataFrame:
    """Read shards written by :func:`write_peak_shards` back with their types.

    With a ``manifest`` (``dataset_id``, ``shard``) only its shards are read, so
    shards of an earlier run with other gene ranges are not counted twice.
    """
    columns = peak_schema(extended).fields
    inside = [f for f in columns if f.name != "dataset_id"]
    schema = T.StructType([*inside, T.StructField("dataset_id", T.StringType()),
                           T.StructField("shard", T.StringType())])
    rows = (spark.read.schema(schema).option("header", True).option("nullValue", NULL_TEXT)
            .option("escape", '"').csv(path)).select(*(f.name for f in columns), "shard")
    if manifest is not None:
        rows = rows.join(manifest.select("dataset_id", "shard").distinct(), ["dataset_id", "shard"],
                         "left_semi").select(rows.columns)
    return rows


def write_by_dataset(df: DataFrame, path: str, fmt: str = "parquet",
                     cluster: tuple[str, ...] | None = ("gene_id",)) -> None:
    """Write a table partitioned by ``dataset_id``, replacing only the datasets present.

    Rows are hash-partitioned on the dataset and the ``cluster`` columns, so
    one large dataset is written by many tasks, and all rows of one gene land
    in one file of their dataset's folder.  With ``cluster=None`` they are
    written as they are partitioned already.
    """
    rows = df if cluster is None else df.repartition("dataset_id", *cluster)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id").format(fmt).save(path))


def write_quarantine(classified: DataFrame, path: str) -> DataFrame:
    """Write classified rows under ``path``, one folder a ``reason``, and read them back.

    The input is classified once; reports, faulty rows and ``ok`` rows all come
    from what was written.  ``path`` must be new, so no fault of an earlier run
    can remain in it.
    """
    classified.write.mode("error").partitionBy("reason").parquet(path)
    return classified.sparkSession.read.schema(classified.schema).parquet(path)


def passed(classified: DataFrame) -> DataFrame:
    """The ``ok`` rows as they came; each stands for one input row."""
    return classified.where(F.col("reason") == "ok").drop("reason", "copies")
