"""Column expressions shared by the operators."""

from lodestar.functions.columns import (
    BP_PER_MB, BP_THRESHOLD, best_of, best_pair, clean_double, make_names,
    parse_number, peak_fields, peak_key, window_bounds, within_window,
)

__all__ = [
    "BP_PER_MB", "BP_THRESHOLD", "best_of", "best_pair", "clean_double", "make_names",
    "parse_number", "peak_fields", "peak_key", "window_bounds", "within_window",
]
