"""Reject repetitive or incompressible texts by how well they compress.

A text's ratio is its zstandard size over its own size.  Prose stays in a band
that depends on length: short texts hardly shrink, long ones shrink to about a
third or a half.  Repeated text falls below the band; random characters and
encoded data stay above it.  Whole texts are compressed, and also each of their
chunks of fixed size, so that a bad part of a long text is not averaged away.
Before that, plain rules on words reject texts that are too short or that
repeat their own phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shingles import windows, word_hashes

# Bytes from which a band holds, its lowest and its highest ratio.  Below the first length any ratio passes.
BANDS = ((64, 0.45, 1.20), (128, 0.35, 1.10), (256, 0.30, 0.92), (1024, 0.20, 0.78), (4096, 0.15, 0.74))
CHUNK = 4096
BAD_CHUNKS = 0.2
SYMBOLS = re.compile(r"[#*$%&|<>]+")
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, bad_chunks double, in_band boolean")


def in_band(size: int, compressed: int) -> bool:
    """Whether a text of ``size`` bytes compresses as prose of its length does."""
    for least, low, high in reversed(BANDS):
        if size >= least:
            return low * size <= compressed <= high * size
    return True


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    if len(words) <= width:
        return 0
    _, group, counts = np.unique(windows(word_hashes(words), width), return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    twice = np.flatnonzero(counts[group] > 1)
    change[twice] += 1
    change[twice + width] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def _duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pd.DataFrame], chunk: int, level: int) -> Iterator[pd.DataFrame]:
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=level).compress
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            text = text or ""
            data = text.encode("utf-8", "surrogatepass")
            words = data.split()
            size = len(squeeze(data))
            bad = 0.0
            if len(data) > chunk:
                parts = [data[at:at + chunk] for at in range(0, len(data), chunk)]
                bad = sum(len(p) for p in parts if not in_band(len(p), len(squeeze(p)))) / len(data)
            rows.append((doc, len(words), len(b"".join(words).decode("utf-8", "surrogatepass")),
                         sum(map(len, SYMBOLS.findall(text))), _duplicate_lines(data), repeated_words(words),
                         size / max(1, len(data)), bad, in_band(len(data), size)))
        yield pd.DataFrame(rows, columns=[field.split()[0] for field in SCHEMA.split(", ")])


def compression_rules(docs: DataFrame, min_words: int = 10, max_repeated: int = 20, chunk: int = CHUNK,
                      bad_chunks: float = BAD_CHUNKS, level: int = 3) -> DataFrame:
    """Judge every whole text by word rules and by compression bands.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``n_words`` between ASCII white space, ``word_chars``
    in them, ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in five-word windows
    found twice or more), ``base_failed``, ``kept``, ``ratio`` and
    ``bad_chunks``, the share of bytes in chunks outside their band (0 for a
    text of one chunk).  ``base_failed`` holds for fewer than ``min_words``
    words and for more than ``max_repeated`` percent of repeated ones.  ``kept``
    is false then, and also if the whole text is outside its band or more than
    ``bad_chunks`` of it.  Null and empty texts have no words, so they fail.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        partial(_measure, chunk=chunk, level=level), SCHEMA)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & F.col("in_band") & (F.col("bad_chunks") <= bad_chunks)
    return found.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "bad_chunks")
