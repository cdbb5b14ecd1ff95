"""Nearest marker: an as-of join on chromosome position, at any distance.

Spark has no as-of join, and joining genes to markers on the chromosome
alone is quadratic.  Instead the markers of each chromosome are cut into
segments between consecutive positions, and each segment is listed under the
position bins it covers.  A probe (a gene start) then finds its segment with
an equi-join on ``(chr, bin)`` plus a range condition, and the nearest marker
is one of the segment's two ends.  Bin widths follow each chromosome's mean
marker spacing, so the segment table has about three rows per marker
whatever the units or the gaps; every probe matches exactly one segment, so
the join needs no grouping afterwards and runs fully in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")


def _bin(pos: Column, cmin: Column, width: Column) -> Column:
    return F.floor((pos - cmin) / width)


def _site(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}.pos").alias(f"{prefix}_pos"),
            F.col(f"{prefix}.ord").alias(f"{prefix}_ord"),
            F.col(f"{prefix}.id").alias(f"{prefix}_id")]


def marker_segments(markers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The per-chromosome bin layout and the binned segment table.

    ``markers`` holds positioned markers (``marker_id, chr, pos, marker_ord``).
    Markers that share a position are represented by the one with the lowest
    map order, which is the one a tie between them must pick.
    """
    sites = (markers.groupBy("chr", "pos")
             .agg(F.min(F.struct(F.col("marker_ord").alias("ord"),
                                 F.col("marker_id").alias("id"))).alias("m"))
             .select("chr", F.struct("pos", "m.ord", "m.id").alias("site")))
    chroms = (sites.groupBy("chr")
              .agg(F.min("site.pos").alias("cmin"), F.max("site.pos").alias("cmax"),
                   F.count("*").alias("n"))
              .select("chr", "cmin", "cmax",
                      F.when(F.col("cmax") > F.col("cmin"),
                             (F.col("cmax") - F.col("cmin")) / F.col("n"))
                      .otherwise(F.lit(1.0)).alias("width")))
    along = Window.partitionBy("chr").orderBy("site.pos")
    linked = sites.select("chr", F.col("site").alias("left"),
                          F.lead("site").over(along).alias("right"),
                          F.lag("site").over(along).alias("before"))
    body = linked.select("chr", "left", "right",
                         F.col("left.pos").alias("lo"),
                         F.coalesce(F.col("right.pos"), F.lit(INF)).alias("hi"))
    head = linked.where(F.col("before").isNull()).select(
        "chr", F.lit(None).cast(linked.schema["left"].dataType).alias("left"),
        F.col("left").alias("right"), F.lit(-INF).alias("lo"), F.col("left.pos").alias("hi"))
    segments = body.unionByName(head).join(chroms, "chr")
    lo_c = F.greatest(F.col("lo"), F.col("cmin"))
    hi_c = F.least(F.col("hi"), F.col("cmax"))
    binned = segments.select(
        "chr", "lo", "hi", *_site("left"), *_site("right"),
        F.explode(F.sequence(_bin(lo_c, F.col("cmin"), F.col("width")),
                             _bin(hi_c, F.col("cmin"), F.col("width")))).alias("bin"))
    return chroms, binned


def nearest_marker_join(probes: DataFrame, markers: DataFrame | None, chr_col: str, pos_col: str,
                        broadcast: bool = True, out: str = "nearest",
                        segments: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Add ``<out>_id`` and ``<out>_ord``: the marker nearest ``pos_col`` on ``chr_col``.

    Equal distances go to the lower map order.  Probes whose chromosome has
    no positioned marker, or whose position is null, get nulls.  ``broadcast``
    ships the segment table to every task; set it only when the marker
    count is known to be small.  ``segments`` reuses the output of
    :func:`marker_segments` when several probe columns are looked up.
    """
    chroms, binned = segments if segments is not None else marker_segments(markers)
    if broadcast:
        chroms, binned = F.broadcast(chroms), F.broadcast(binned)
    p = probes.alias("p")
    c = chroms.alias("c")
    pos = F.col(f"p.{pos_col}")
    with_layout = p.join(c, F.col(f"p.{chr_col}") == F.col("c.chr"), "left").select(
        "p.*",
        _bin(F.least(F.greatest(pos, F.col("c.cmin")), F.col("c.cmax")),
             F.col("c.cmin"), F.col("c.width")).alias("_probe_bin"))
    w = with_layout.alias("w")
    s = binned.alias("s")
    cond = ((F.col(f"w.{chr_col}") == F.col("s.chr")) & (F.col("w._probe_bin") == F.col("s.bin"))
            & (F.col(f"w.{pos_col}") >= F.col("s.lo")) & (F.col(f"w.{pos_col}") < F.col("s.hi")))
    joined = w.join(s, cond, "left")
    spos = F.col(f"w.{pos_col}")
    d_left = F.abs(F.col("s.left_pos") - spos)
    d_right = F.abs(F.col("s.right_pos") - spos)
    take_left = (F.col("s.right_id").isNull()
                 | (F.col("s.left_id").isNotNull()
                    & ((d_left < d_right)
                       | ((d_left == d_right) & (F.col("s.left_ord") < F.col("s.right_ord"))))))
    return joined.select(
        *[F.col(f"w.{c_}") for c_ in probes.columns],
        F.when(take_left, F.col("s.left_id")).otherwise(F.col("s.right_id")).alias(f"{out}_id"),
        F.when(take_left, F.col("s.left_ord")).otherwise(F.col("s.right_ord")).alias(f"{out}_ord"))
