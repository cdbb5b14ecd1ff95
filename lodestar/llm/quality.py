"""Quality scores from histogram gradient-boosted trees over document statistics.

Every whole text is reduced to a row of statistics.  Trees are grown on a
bounded sample of labelled rows: features are cut into quantile bins once, and
each split is read off histograms of gradients.  The finished trees are flat
arrays, which numpy walks for a whole batch of documents at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import written

STATISTICS = (
    "log_chars", "log_words", "word_length", "upper", "digits", "symbols", "stops", "commas",
    "exclaims", "other_bytes", "distinct_words", "repeated_next", "top_word", "one_letter",
    "long_words", "log_lines", "distinct_lines", "line_words", "capital_words", "symbol_words",
)
_BYTES = np.zeros(256, dtype=np.int64)
for _kind, _set in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                              b"#$%&*+/<=>@\\^_`{|}~", b".?", b",;:", b"!"), start=1):
    _BYTES[list(_set)] = _kind
_BYTES[128:] = 7


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, in the order of ``STATISTICS``; zeros for an empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    kinds = np.bincount(_BYTES[np.arange(256)], np.bincount(data, minlength=256), minlength=8) / data.size
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    n = len(words)
    return [
        np.log1p(len(text)), np.log1p(n), lengths.mean(), *kinds[1:7], kinds[7],
        len(counts) / n, sum(map(str.__eq__, words, words[1:])) / n,
        counts.most_common(1)[0][1] / n, (lengths == 1).mean(), (lengths > 15).mean(),
        np.log1p(len(lines)), len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        sum(map(str.istitle, counts)) / len(counts),
        sum(not w[-1].isalnum() for w in counts) / len(counts),
    ]


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "x": batch["text"].map(statistics)})


class Trees:
    """Boosted trees of one depth: per level-order node a feature and threshold, per leaf a value."""

    def __init__(self, depth: int = 4, rounds: int = 60, rate: float = 0.15, bins: int = 64,
                 ridge: float = 1.0, least: int = 10):
        self.depth, self.rounds, self.rate, self.bins = depth, rounds, rate, bins
        self.ridge, self.least = ridge, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        edges = np.quantile(x, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
        mean = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        self.base = np.log(mean / (1 - mean))
        inner = 2**self.depth - 1
        self.feature = np.zeros((self.rounds, inner), dtype=np.int64)
        self.threshold = np.full((self.rounds, inner), np.inf)
        self.value = np.zeros((self.rounds, inner + 1))
        score = np.full(len(y), self.base)
        for tree in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            score += self._grow(tree, binned, edges, p - y, p * (1 - p))
        return self

    def _grow(self, tree: int, binned: np.ndarray, edges: np.ndarray, g: np.ndarray,
              h: np.ndarray) -> np.ndarray:
        node = np.zeros(len(g), dtype=np.int64)
        for level in range(self.depth):
            first, width = 2**level - 1, 2**level
            gains, cuts = np.zeros((binned.shape[1], width)), np.zeros((binned.shape[1], width), dtype=int)
            for f in range(binned.shape[1]):
                cell = node * self.bins + binned[:, f]
                gs, hs, ns = (np.bincount(cell, w, width * self.bins).reshape(width, -1).cumsum(axis=1)
                              for w in (g, h, None))
                left, right = gs**2 / (hs + self.ridge), (gs[:, -1:] - gs)**2 / (hs[:, -1:] - hs + self.ridge)
                gain = left + right - gs[:, -1:]**2 / (hs[:, -1:] + self.ridge)
                gain[(ns < self.least) | (ns[:, -1:] - ns < self.least)] = 0.0
                cuts[f], gains[f] = gain.argmax(axis=1), gain.max(axis=1)
            best = gains.argmax(axis=0)
            at = cuts[best, np.arange(width)]
            split = gains.max(axis=0) > 1e-9
            self.feature[tree, first:first + width] = best
            self.threshold[tree, first:first + width] = np.where(
                split, edges[np.minimum(at, len(edges) - 1), best], np.inf)
            right = split[node] & (binned[np.arange(len(g)), best[node]] > at[node])
            node = 2 * node + right
        gs, hs = (np.bincount(node, w, 2**self.depth) for w in (g, h))
        self.value[tree] = -self.rate * gs / (hs + self.ridge)
        return self.value[tree][node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def _score(batches: Iterator[pd.DataFrame], trees) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            x = np.stack(batch["x"].to_numpy())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": trees.value.predict(x)})


def quality_scores(docs: DataFrame, labels: DataFrame, train: Column, max_rows: int = 20_000) -> DataFrame:
    """Score every whole text for quality: the probability that its label would be 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1).  The model learns from labelled rows where ``train``,
    a condition on ``doc_id``, holds; about ``max_rows`` of them at most, chosen
    by a hash of the id.  Returns ``doc_id`` and ``score``.  Null and empty
    texts have all statistics 0 and get the score the trees give to those.
    Rows without a quality label teach nothing; without any the score is 0.5.
    """
    spark = docs.sparkSession
    measured = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                       .mapInPandas(_measure, "doc_id long, x array<double>"), "statistics")
    known = labels.select("doc_id", "quality").where("quality is not null").where(train)
    share = max_rows / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = measured.join(known, "doc_id").select("x", "quality").toPandas()
    if rows.empty:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    trees = Trees().fit(np.stack(rows["x"].to_numpy()), rows["quality"].to_numpy(dtype=float))
    return measured.mapInPandas(partial(_score, trees=spark.sparkContext.broadcast(trees)),
                                "doc_id long, score double")
