"""The marker map: flattening, cleaning, units and coverage.

The map is one row per chromosome with its markers as an ordered array.  All
operators here work on that small table; the flattened marker table grows
with the number of markers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import BP_PER_MB, BP_THRESHOLD, clean_double
from lodestar.schemas import MARKER_MAP, check_schema

UNITS = ("auto", "bp", "Mb")


def flatten_map(marker_map: DataFrame) -> DataFrame:
    """One row per map element: ``marker_id, chr, pos, marker_ord``.

    ``marker_ord`` numbers the markers from 0 over the whole map in the order
    of ``chr_ord``, then array position.  The offsets come from a running sum
    over the chromosome rows (one per chromosome), so no step orders the
    markers themselves in a single task.  NaN positions become null.
    """
    check_schema(marker_map, MARKER_MAP, "marker_map")
    sizes = marker_map.select("chr", "chr_ord", F.size("markers").alias("n"))
    by_order = Window.orderBy("chr_ord", "chr").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "chr", F.coalesce(F.sum("n").over(by_order), F.lit(0)).cast("long").alias("offset"))
    exploded = marker_map.select("chr", F.posexplode("markers").alias("i", "m"))
    return (exploded.join(F.broadcast(offsets), "chr")
            .select(F.col("m.marker_id").alias("marker_id"),
                    F.col("chr"),
                    clean_double(F.col("m.pos")).alias("pos"),
                    (F.col("offset") + F.col("i")).cast("long").alias("marker_ord")))


def clean_markers(markers: DataFrame) -> DataFrame:
    """Markers that have a position (neither null nor NaN)."""
    return markers.where(F.col("pos").isNotNull() & ~F.isnan("pos")).select(
        "marker_id", "chr", "pos", "marker_ord")


def marker_scale(markers: DataFrame, unit: str = "auto") -> DataFrame:
    """A one-row frame with the divisor that puts positions in Mb.

    ``auto`` divides by 1e6 only when every position is above 200,000, the
    smallest value a base-pair position can plausibly take; one smaller
    value keeps the whole table as it is.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    if unit == "bp":
        return markers.sparkSession.range(1).select(F.lit(BP_PER_MB).alias("scale"))
    if unit == "Mb":
        return markers.sparkSession.range(1).select(F.lit(1.0).alias("scale"))
    vote = F.coalesce(F.bool_and(F.col("pos") > F.lit(BP_THRESHOLD)), F.lit(True))
    return markers.agg(F.when(vote, F.lit(BP_PER_MB)).otherwise(F.lit(1.0)).alias("scale"))


def with_scale(df: DataFrame, scale: DataFrame) -> DataFrame:
    """Attach the one-row ``scale`` frame to every row.

    The right side is a single row (a scalar), broadcast to every task, so
    this is a map-side join; unlike a scalar subquery it is planned as an
    exchange that Spark reuses wherever the same frame appears again.
    """
    return df.crossJoin(F.broadcast(scale))


def normalize_marker_units(markers: DataFrame, unit: str = "auto") -> DataFrame:
    """Positioned markers in Mb (see :func:`marker_scale`)."""
    return with_scale(markers, marker_scale(markers, unit)).select(
        "marker_id", "chr", (F.col("pos") / F.col("scale")).alias("pos"), "marker_ord")


def prepared_markers(marker_map: DataFrame, unit: str = "auto") -> DataFrame:
    """Flatten, clean and convert the map: the marker table every job uses."""
    return normalize_marker_units(clean_markers(flatten_map(marker_map)), unit)


def map_coverage(marker_map: DataFrame, unit: str = "auto") -> DataFrame:
    """Quality of the map per chromosome.

    ``n_markers`` counts array elements, ``n_positioned`` those with a
    position; ``min_pos``/``max_pos`` are in Mb under the whole-map unit rule;
    ``n_shared`` counts positioned markers whose position another marker of
    the same chromosome shares.
    """
    flat = flatten_map(marker_map)
    positioned = clean_markers(flat)
    shared = (positioned.groupBy("chr", "pos").agg(F.count("*").alias("c"))
              .where(F.col("c") > 1)
              .groupBy("chr").agg(F.sum("c").alias("n_shared")))
    stats = flat.groupBy("chr").agg(
        F.count("*").alias("n_markers"),
        F.count("pos").alias("n_positioned"),
        F.min("pos").alias("min_raw"),
        F.max("pos").alias("max_raw"))
    return (with_scale(marker_map.select("chr", "chr_ord"), marker_scale(positioned, unit))
            .join(stats, "chr", "left")
            .join(shared, "chr", "left")
            .select("chr", "chr_ord",
                    F.coalesce("n_markers", F.lit(0)).cast("long").alias("n_markers"),
                    F.coalesce("n_positioned", F.lit(0)).cast("long").alias("n_positioned"),
                    (F.col("min_raw") / F.col("scale")).alias("min_pos"),
                    (F.col("max_raw") / F.col("scale")).alias("max_pos"),
                    F.coalesce("n_shared", F.lit(0)).cast("long").alias("n_shared")))
