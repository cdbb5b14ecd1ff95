"""Find stretches of a text that repeat a few words over and over.

Two words that are ``q`` places apart lie on the diagonal of lag ``q``.  Each
word's latest earlier occurrence puts it on one diagonal; if the word before it
lies on the same one, that diagonal's match length grows, otherwise the diagonal
ends and gives a run if it is long enough.

Frequent words would touch too many diagonals, so occurrences are looked up in
a context: the last 1, 2, 4, 8 ... words.  Within a run of period ``q`` the
latest earlier occurrence of ``m`` words is exactly ``q`` places back as soon as
``m >= q``, so each run is found once, by the first such context.  Only words
whose shorter context occurs again are looked up in the next one.  The work is
n log n in the words of a text, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("doc_id long, start long, length long, period long, "
          "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def numbered(words: list[bytes]) -> np.ndarray:
    """One small number for each distinct word."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))


def runs(ids: np.ndarray, times: int = 4, least: int = 6) -> np.ndarray:
    """(start, length, period) of every run, by start and period.

    A run has its smallest period, reaches as far as that period holds, and is
    at least ``least`` words and ``times`` periods long.
    """
    found, n, context = [], ids.size, 1
    at = np.arange(n)
    while at.size and times * (context // 2 + 1) <= n:
        values = np.full(n, -1, dtype=np.int64)
        values[at] = ids
        order = np.argsort(ids, kind="stable")
        same = ids[order[1:]] == ids[order[:-1]]
        lag = np.zeros(n, dtype=np.int64)
        lag[at[order[1:][same]]] = (at[order[1:]] - at[order[:-1]])[same]
        edges = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        first, last = edges[:-1], edges[1:] - 1
        period = lag[first]
        start = first - context + 1 - period
        length = last + 1 - start
        long = (2 * period > context) & (period <= context) & (length >= np.maximum(least, times * period))
        found.append(np.stack([start, length, period], axis=1)[long])
        # Words whose context occurs twice or more, and so does the one before that context.
        twice = np.zeros(n, dtype=bool)
        twice[at[order[1:][same]]] = twice[at[order[:-1][same]]] = True
        at = np.flatnonzero(twice)
        at = at[at >= context]
        at = at[twice[at - context]]
        ids = np.unique(values[at - context] * n + values[at], return_inverse=True)[1]
        context *= 2
    out = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found])
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _describe(text: str | None, times: int, least: int) -> tuple:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    found = runs(numbered(words), times, least)
    best = (None, None, None)
    if len(found):
        best = max(found.tolist(), key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    listed = [dict(zip(("start", "length", "period"), run)) for run in found.tolist()]
    return (*best, listed, b" ".join(words).decode("utf-8", "surrogatepass"))


def _find(batches: Iterator[pd.DataFrame], times: int, least: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = pd.DataFrame([_describe(text, times, least) for text in batch["text"]], index=batch.index,
                            columns=["start", "length", "period", "runs", "collapsed"])
        yield pd.concat([batch[["doc_id"]], made.astype(dict.fromkeys(made.columns[:3], "Int64"))], axis=1)


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """Runs of repeated words in every whole text, and the text with each run cut to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    stand between ASCII white space and are numbered from 0.  Returns one row
    per input row: ``start``, ``length`` and ``period`` of the run with most
    repetitions (the first one on ties; nulls without a run), all ``runs`` by
    start and period, and ``collapsed``, the words that no run repeats joined by
    single spaces.  Null and empty texts have no words.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        partial(_find, times=times, least=least), SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """The result of :func:`periodic_runs` with counts and SHA-256 digests in place of lists and texts."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
