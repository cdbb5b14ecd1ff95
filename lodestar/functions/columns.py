"""Column expressions used across the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written in decimal or exponent form, as an earlier run prints it
# ("12.5", "-3", ".5", "1.25e+01").  Anything else, "NA" included, is missing.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Positions at or below this many base pairs cannot be base pairs of a real
# chromosome start, so a table holding one is taken to be in Mb already.
BP_THRESHOLD = 200000.0
BP_PER_MB = 1e6


def clean_double(c: Column | str) -> Column:
    """NaN becomes null; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def parse_number(c: Column | str) -> Column:
    """Text to double: a decimal or exponent number converts, the rest is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def peak_key(lod: str = "lod", marker_ord: str = "marker_ord") -> Column:
    """A struct whose ordering is the peak ordering: ``(lod, rank)``.

    Higher LOD wins; equal LODs go to the lower map order (``rank`` is the
    negated map order).  Both fields are fixed-width numbers, so the
    aggregation buffers stay small; the winner's id, chromosome and position
    are looked up by map order afterwards, on the per-gene result.
    """
    return F.struct(F.col(lod).alias("lod"), (-F.col(marker_ord)).alias("rank"))


def best_of(cond: Column, key: Column | None = None) -> Column:
    """Aggregate: the ``(lod, rank)`` of the best scored, mapped marker where ``cond`` holds.

    Null when no row qualifies.  Rows without a score or without a map
    position never qualify.
    """
    key = peak_key() if key is None else key
    ok = F.coalesce(cond, F.lit(False)) & F.col("lod").isNotNull() & F.col("pos").isNotNull()
    return F.max(F.when(ok, key))


def best_pair(a: Column, b: Column) -> Column:
    """The better of two peak structs; ``greatest`` skips a null side."""
    return F.greatest(a, b)


def peak_fields(struct_col: Column | str, prefix: str, suffix: str = "") -> list[Column]:
    """The four output columns of a peak struct."""
    s = F.col(struct_col) if isinstance(struct_col, str) else struct_col
    return [
        s.getField("id").alias(f"{prefix}_id{suffix}"),
        s.getField("chr").alias(f"{prefix}_chr{suffix}"),
        s.getField("pos").alias(f"{prefix}_pos{suffix}"),
        s.getField("lod").alias(f"{prefix}_lod{suffix}"),
    ]


def window_bounds(anchor_pos: Column, window_size: float) -> tuple[Column, Column]:
    """Lower and upper edge of a window of full width ``window_size``.

    The lower edge is clipped at zero.  A null anchor gives null edges.
    """
    half = window_size / 2.0
    lower = F.when(anchor_pos.isNotNull(), F.greatest(F.lit(0.0), anchor_pos - F.lit(half)))
    upper = anchor_pos + F.lit(half)
    return lower, upper


def within_window(chr_: Column, pos: Column, anchor_chr: Column,
                  lower: Column, upper: Column) -> Column:
    """True when the marker lies in the window, both ends inclusive; never null."""
    inside = (chr_ == anchor_chr) & (pos >= lower) & (pos <= upper)
    return F.coalesce(inside, F.lit(False))


def make_names(c: Column) -> Column:
    """A syntactically valid file stem, as R's ``make.names`` writes it.

    Characters other than letters, digits, dot and underscore become dots, and
    an ``X`` is put in front unless the name starts with a letter or with a
    dot that is not followed by a digit.
    """
    cleaned = F.regexp_replace(c, r"[^A-Za-z0-9._]", ".")
    valid_start = cleaned.rlike(r"^([A-Za-z]|\.(?![0-9]))")
    return F.when(valid_start, cleaned).otherwise(F.concat(F.lit("X"), cleaned))
