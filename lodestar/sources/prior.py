"""Peak tables of an earlier run, stored as text.

An earlier run's peaks come as text (a Parquet table of strings or CSV files
with a header).  Columns are typed by name, never by position: positions and
LODs become doubles when the text is a decimal or exponent number, and
``NA``, empty or malformed text becomes null.  Identifiers and chromosomes
stay text, so an all-digit chromosome is never turned into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import parse_number
from lodestar.schemas import PRIOR_REQUIRED, PRIOR_TEXT_COLUMNS, SchemaMismatch

NUMERIC = {"start"} | {c for c in PRIOR_TEXT_COLUMNS if c.endswith(("_pos", "_lod"))}
MISSING_TEXT = ("NA", "")


def _text(c: str):
    col = F.col(c).cast("string")
    return F.when(~col.isin(*MISSING_TEXT), col)


def require_columns(df: DataFrame, required: list[str], name: str = "prior peaks") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")


def type_prior_peaks(text: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Type a text peak table by column name.

    Fails before any row is read when a required column is missing.  Columns
    of the full peak table that are absent and not required come out null.
    """
    require_columns(text, PRIOR_REQUIRED if required is None else required)
    cols = []
    for c in PRIOR_TEXT_COLUMNS:
        if c not in text.columns:
            cols.append(F.lit(None).cast("double" if c in NUMERIC else "string").alias(c))
        elif c in NUMERIC:
            cols.append(parse_number(F.col(c).cast("string")).alias(c))
        elif c in ("dataset_id", "gene_id"):
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(_text(c).alias(c))
    return text.select(*cols)


def read_prior_text(spark: SparkSession, path: str, dataset_id: str | None = None) -> DataFrame:
    """Read an earlier run's CSV output (one file or a folder of shards), every column as text.

    Dataset names in folder names stay text too, so "007" is not read as 7.
    A file without a ``dataset_id`` column gets the one given.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    columns = reader.csv(path).columns
    text = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(path)
    if "dataset_id" not in text.columns:
        if dataset_id is None:
            raise SchemaMismatch("prior peaks: no dataset_id column and none given")
        text = text.withColumn("dataset_id", F.lit(dataset_id))
    return text


def read_prior_csv(spark: SparkSession, path: str, dataset_id: str | None = None) -> DataFrame:
    """An earlier run's CSV output with its columns typed by name."""
    return type_prior_peaks(read_prior_text(spark, path, dataset_id))


def project_prior_peaks(prior: DataFrame) -> DataFrame:
    """Gene columns plus the max and distal peaks renamed as ``ext_`` anchors."""
    renamed = [F.col(f"{p}_{f}").alias(f"ext_{p}_{f}")
               for p in ("max", "distal") for f in ("id", "chr", "pos", "lod")]
    return prior.select("dataset_id", "gene_id", "symbol", "chr_gene", "start", *renamed)


def distinct_prior_peaks(projected: DataFrame) -> DataFrame:
    """Distinct projected rows; nulls compare equal."""
    return projected.distinct()


def prior_annotations(prior_text: DataFrame) -> DataFrame:
    """The annotation of the comparison job: typed, projected, distinct rows."""
    return distinct_prior_peaks(project_prior_peaks(type_prior_peaks(prior_text)))


def bad_number(text: DataFrame) -> F.Column:
    """True when some numeric column holds text that is not a number, NA or empty."""
    flags = []
    for c in sorted(NUMERIC):
        if c in text.columns:
            v = F.col(c)
            flags.append(v.isNotNull() & ~v.isin(*MISSING_TEXT) & parse_number(v).isNull())
    return F.greatest(*flags) if len(flags) > 1 else flags[0]
