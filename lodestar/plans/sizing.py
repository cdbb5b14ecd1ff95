"""Broadcast decisions backed by a row count.

A side is broadcast only when a count shows it is below a limit; otherwise
the join is left to Spark's shuffle joins (and adaptive execution).  The
limit is the session setting ``lodestar.broadcast.maxRows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_MAX_ROWS = 2_000_000


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("lodestar.broadcast.maxRows", str(DEFAULT_MAX_ROWS)))


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Counting stops one row past the limit, so a large side costs no more
    than reading ``limit + 1`` rows.
    """
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    return df.limit(limit + 1).count() <= limit
