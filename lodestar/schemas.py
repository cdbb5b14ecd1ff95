"""Schemas of the input tables and of the peak summaries, with checks.

Every job checks its inputs against these schemas before any row is scored,
so that a renamed or retyped column fails at analysis time rather than after
an expensive scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MARKER_MAP = _struct(
    ("chr", S), ("chr_ord", I),
    ("markers", T.ArrayType(_struct(("marker_id", S), ("pos", D)))),
)
GENOPROBS = _struct(("marker_id", S), ("sample_id", S), ("probs", T.ArrayType(D)))
KINSHIP = _struct(("chr", S), ("sample_i", S), ("sample_j", S), ("k", D))
MOUSE_COVARIATES = _struct(
    ("sample_id", S), ("sex", S), ("generation", S), ("diet", S), ("batch", S),
    ("age_weeks", D), ("weight_g", D),
)
GENE_ANNOT = _struct(
    ("dataset_id", S), ("gene_id", S), ("symbol", S), ("chr", S), ("start", D),
    ("end", D), ("strand", S), ("biotype", S), ("description", S),
)
GENE_EXPRESSION = _struct(
    ("dataset_id", S), ("sample_id", S), ("gene_id", S), ("gene_ord", L), ("value", D),
)
LOD_SCORES = _struct(("dataset_id", S), ("marker_id", S), ("gene_id", S), ("lod", D))

# Peak tables of an earlier run are stored as text: every column is a string.
PRIOR_TEXT_COLUMNS = [
    "dataset_id", "gene_id", "symbol", "chr_gene", "start",
    "nearest_id", "nearest_chr", "nearest_pos", "nearest_lod",
    "max_id", "max_chr", "max_pos", "max_lod",
    "local_id", "local_chr", "local_pos", "local_lod",
    "distal_id", "distal_chr", "distal_pos", "distal_lod",
]
PRIOR_PEAKS = _struct(*[(c, S) for c in PRIOR_TEXT_COLUMNS])

# Columns of a prior peak table that the comparison job needs.
PRIOR_REQUIRED = [
    "dataset_id", "gene_id", "symbol", "chr_gene", "start",
    "max_id", "max_chr", "max_pos", "max_lod",
    "distal_id", "distal_chr", "distal_pos", "distal_lod",
]

TABLES: dict[str, T.StructType] = {
    "marker_map": MARKER_MAP,
    "genoprobs": GENOPROBS,
    "kinship": KINSHIP,
    "mouse_covariates": MOUSE_COVARIATES,
    "gene_annot": GENE_ANNOT,
    "gene_expression": GENE_EXPRESSION,
    "lod_scores": LOD_SCORES,
    "prior_peaks": PRIOR_PEAKS,
}

# Output column order of the peak summary and its comparison extension.
GENE_COLUMNS = ["dataset_id", "gene_id", "symbol", "chr_gene", "start"]
PEAK_FIELDS = ["id", "chr", "pos", "lod"]
BASE_PEAKS = ["nearest", "max", "local", "distal"]
EXT_PEAKS = ["max", "distal"]


def peak_columns(peak: str, suffix: str = "") -> list[str]:
    return [f"{peak}_{f}{suffix}" for f in PEAK_FIELDS]


GENE_PEAKS_COLUMNS = GENE_COLUMNS + [c for p in BASE_PEAKS for c in peak_columns(p)]
GENE_PEAKS_EXT_COLUMNS = GENE_PEAKS_COLUMNS + [
    c for p in EXT_PEAKS for c in peak_columns(p, "_ext")]


def peak_schema(extended: bool = False) -> T.StructType:
    names = GENE_PEAKS_EXT_COLUMNS if extended else GENE_PEAKS_COLUMNS
    fields = []
    for name in names:
        numeric = name == "start" or name.endswith(("_pos", "_lod", "_pos_ext", "_lod_ext"))
        fields.append(T.StructField(name, D if numeric else S, True))
    return T.StructType(fields)


class SchemaMismatch(ValueError):
    """An input table lacks a column or has a column of another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str,
                 exact: bool = False) -> DataFrame:
    """Fail unless ``df`` has every column of ``expected`` with the same type.

    Columns bind by name.  With ``exact`` the column set must match as well.
    Nullability is not compared: Parquet files mark every column nullable.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name!r}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(
                f"column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if exact:
        extra = sorted(set(have) - {f.name for f in expected.fields})
        problems.extend(f"unexpected column {c!r}" for c in extra)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        if [f.name for f in a.fields] != [f.name for f in b.fields]:
            return False
        return all(_same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields))
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b)
