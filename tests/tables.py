"""Small input tables built in the tests and written as a table folder."""

from __future__ import annotations

import uuid
from pathlib import Path

from lodestar.schemas import TABLES

GENE_ANNOT_EXTRA = (None, None, "protein_coding", "")


def write_tables(spark, folder: Path, **tables) -> str:
    """Write each named list of rows as ``<folder>/<name>.parquet`` with its schema."""
    root = folder / f"tables-{uuid.uuid4().hex[:8]}"
    root.mkdir(parents=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


# The worked peak example: positions in Mb, window 5 Mb, map order m1..m9.
MARKERS = [
    ("1", 1, [("m1", 1.0), ("m2", 7.5), ("m3", 10.0), ("m4", 12.5), ("m5", 12.75)]),
    ("2", 2, [("m6", 10.0), ("m7", 30.0)]),
    ("X", 3, [("m8", 5.0)]),
    ("3", 4, [("m9", None)]),
]
LOD_TABLE = {
    # marker: gA gB gC gD gF
    "m1": (1, 6, 1, 2, 1), "m2": (4, 2, 1, 1, 1), "m3": (3, 1, 2, 1, 1),
    "m4": (5, 1, 1, 1, 1), "m5": (9, 1, 1, 1, 1), "m6": (2, 6, 3, 1, 1),
    "m7": (1, 6, 4, 1, 1), "m8": (1, 1, 8, 3, 1), "m9": (99, 99, 99, 99, 99),
}
GENES = ["gA", "gB", "gC", "gD", "gF"]
ANNOT = [("gA", "1", 10.0), ("gB", "1", 2.0), ("gC", "2", 21.0), ("gD", "MT", 0.005),
         ("gE", "1", 5.0)]


def scaled_map(scale: float = 1.0, first_pos: float | None = None):
    rows = []
    for chr_, ordr, ms in MARKERS:
        out = []
        for mid, pos in ms:
            value = None if pos is None else pos * scale
            if mid == "m1" and first_pos is not None:
                value = first_pos
            out.append((mid, value))
        rows.append((chr_, ordr, out))
    return rows


def lod_rows(dataset="D", overrides=None, drop=()):
    rows = []
    for marker, values in LOD_TABLE.items():
        for gene, lod in zip(GENES, values):
            if (marker, gene) in drop:
                continue
            value = (overrides or {}).get((marker, gene), float(lod))
            rows.append((dataset, marker, gene, value))
    return rows


def annot_rows(dataset="D", scale=1.0, extra=()):
    rows = [(dataset, g, g.upper(), c, s * scale, s * scale + 1.0, "+", "protein_coding", "")
            for g, c, s in ANNOT]
    rows += [(dataset, g, g.upper(), c, None if s is None else s * scale, None, "+",
              "protein_coding", "") for g, c, s in extra]
    return rows


def prior_rows(dataset="D"):
    """Earlier-run rows as text: gene columns and max/distal anchors (chr:pos)."""
    anchors = {"gA": ("1", "7.5", "1", "12.75"), "gB": ("2", "30.0", "2", "30.0"),
               "gC": ("2", "50.0", "2", "50.0"), "gD": ("1", "1.0", "1", "1.0")}
    starts = {g: s for g, _, s in ANNOT}
    chrs = {g: c for g, c, _ in ANNOT}
    rows = []
    for g, (mc, mp, dc, dp) in anchors.items():
        rows.append((dataset, g, g.upper(), chrs[g], str(starts[g]),
                     "NA", "NA", "NA", "NA",
                     "x", mc, mp, "1.0",
                     "NA", "NA", "NA", "NA",
                     "y", dc, dp, "2.0"))
    return rows
