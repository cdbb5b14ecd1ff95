"""Reading the input tables with a schema check.

Tables are Parquet folders named after the table under one root
(``<root>/<name>.parquet``).  The schema is compared with the expected one
from the file footers before any row is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import clean_double
from lodestar.schemas import GENE_EXPRESSION, TABLES, check_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, checked against its schema, columns in schema order."""
    expected = TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, expected, name)
    return df.select(*[f.name for f in expected.fields])


def load_dataset(spark: SparkSession, root: str, dataset_id: str) -> DataFrame:
    """The expression rows of one dataset; NaN values become null.

    The dataset filter is pushed into the Parquet scan.  An unknown dataset
    gives an empty frame.
    """
    expr = read_table(spark, root, "gene_expression")
    return clean_expression(expr.where(F.col("dataset_id") == F.lit(dataset_id)))


def clean_expression(expr: DataFrame) -> DataFrame:
    check_schema(expr, GENE_EXPRESSION, "gene_expression")
    return expr.select("dataset_id", "sample_id", "gene_id", "gene_ord",
                       clean_double("value").alias("value"))


def select_gene_range(expr: DataFrame, first: int | None = None,
                      last: int | None = None) -> DataFrame:
    """Rows of genes whose 0-based position lies in ``[first, last]``.

    Either bound may be omitted.  ``first > last`` keeps nothing.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("gene_ord") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("gene_ord") <= F.lit(last))
    return expr.where(cond)
