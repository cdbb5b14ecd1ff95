"""Language identification with segmentation-marginalised unigrams.

Every language has its own probabilities for the pieces of one fixed
vocabulary.  A word can be cut into pieces in many ways; its probability is
the sum over all of them, which a forward pass over its letters computes.
Pieces never cross white space, so a text's log likelihood is the sum over its
words, and each distinct word is scored once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from copy import copy
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.scratch import written

LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
LONGEST_PIECE = 8
STRETCH = 24
UNKNOWN = "und"
# A learned language explains a text if its log likelihood is at least this much for each letter.
# Known languages stay well above.  The second number is what names and rare words may cost a short text.
LEAST_PER_LETTER, LEAST = -3.5, -20.0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces, with or without the word-start mark, of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if len(p) <= LONGEST_PIECE and p == p.lower()
                   and (p.removeprefix(START).isalpha() or p == START)})


def _hash(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(codes.shape[:-1], dtype=np.uint64)
    for i in range(codes.shape[-1]):
        out = (out + codes[..., i] + np.uint64(1)) * _BASE
    return out


def _codes(words: list[str]) -> np.ndarray:
    return np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


class PieceModel:
    """Piece probabilities per language, and the forward algorithm over them."""

    def __init__(self, pieces: list[str], languages: list[str]):
        hashes = np.array([_hash(_codes([p]))[0] for p in pieces], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.languages = languages
        size = len(pieces)
        # The last two rows: a single letter outside the vocabulary, and no piece at all.
        self.probs = np.full((size + 2, len(languages)), 1.0 / size)
        self.probs[size:] = [[1e-7], [0.0]]

    def _lattice(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(end, length, piece row per word) for words of one length."""
        codes = _codes(words)
        for start in range(codes.shape[1]):
            rolling = np.zeros(len(words), dtype=np.uint64)
            for length in range(1, min(LONGEST_PIECE, codes.shape[1] - start) + 1):
                rolling = (rolling + codes[:, start + length - 1] + np.uint64(1)) * _BASE
                at = np.minimum(np.searchsorted(self.hashes, rolling), self.hashes.size - 1)
                missing = self.hashes.size + (length > 1)
                yield start, length, np.where(self.hashes[at] == rolling, at, missing)

    def forward(self, words: list[str]) -> np.ndarray:
        """Probability of each word (all of one length) per language."""
        alpha = np.zeros((len(words[0]) + 1, len(words), len(self.languages)))
        alpha[0] = 1.0
        for start, length, rows in self._lattice(words):
            alpha[start + length] += alpha[start] * self.probs[rows]
        return alpha[-1]

    def expected(self, words: list[str], counts: np.ndarray, language: int) -> np.ndarray:
        """Expected piece counts of one language over all segmentations of words (all of one length)."""
        probs = self.probs[:, language]
        steps = list(self._lattice(words))
        alpha = np.zeros((len(words[0]) + 1, len(words)))
        beta = np.zeros_like(alpha)
        alpha[0], beta[-1] = 1.0, 1.0
        for start, length, rows in steps:
            alpha[start + length] += alpha[start] * probs[rows]
        for start, length, rows in reversed(steps):
            beta[start] += beta[start + length] * probs[rows]
        weight = counts / np.maximum(alpha[-1], 1e-300)
        out = np.zeros(len(probs))
        for start, length, rows in steps:
            out += np.bincount(rows, alpha[start] * probs[rows] * beta[start + length] * weight, minlength=len(out))
        return out

    def improved(self, totals: np.ndarray, smooth: float = 0.1) -> PieceModel:
        """The model whose probabilities follow the expected counts of all words (pieces x languages)."""
        better = copy(self)
        better.probs = self.probs.copy()
        better.probs[:-2] = (totals[:-2] + smooth) / (totals[:-2] + smooth).sum(axis=0)
        return better


def by_length(words: list[str], most: int = 20_000) -> list[list[int]]:
    """Positions of words, in blocks of one length each."""
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(len(word), []).append(i)
    return [g[i:i + most] for g in groups.values() for i in range(0, len(g), most)]


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters with a start mark; very long runs are cut into stretches."""
    found = LETTERS.findall((text or "").lower())
    if len(text or "") > STRETCH and max(map(len, found), default=0) > STRETCH:
        return [(START if i == 0 else "") + w[i:i + STRETCH] for w in found for i in range(0, len(w), STRETCH)]
    return [START + w for w in found]


class _Scores(dict):
    """Word to its row in a table of log probabilities and length, filled in blocks and of bounded size."""

    def __init__(self, model: PieceModel, limit: int = 400_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.table = np.zeros((0, len(model.languages) + 1))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Log likelihood of each text per language, and last its letters and word starts; nan without letters."""
        if len(self) > self.limit:
            self.clear()
            self.table = self.table[:0]
        rows = [np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
                for words in map(letter_words, texts)]
        if self.new:
            start = len(self.table)
            self.table = np.vstack([self.table, np.empty((len(self.new), self.table.shape[1]))])
            for part in by_length(self.new):
                self.table[start + np.array(part), :-1] = np.log(np.maximum(
                    self.model.forward([self.new[i] for i in part]), 1e-300))
                self.table[start + np.array(part), -1] = len(self.new[part[0]])
            self.new = []
        return np.array([self.table[r].sum(axis=0) if r.size else np.full(self.table.shape[1], np.nan)
                         for r in rows]).reshape(len(rows), -1)


@lru_cache(maxsize=1)
def _shared_scores(model: PieceModel) -> _Scores:
    """Word scores that the tasks of one worker process share."""
    return _Scores(model)


def predictor(spark: SparkSession, model: PieceModel | None) -> Callable[[Column], Column]:
    """A column function from text to ``struct<lang_pred, score, explained>``.

    ``explained`` is false for texts that are too unlikely in every learned
    language, such as those in other scripts, and for texts without letters.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, explained boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _shared_scores(shared.value)
        names = np.array(shared.value.languages, dtype=object)
        for batch in texts:
            parts = [scores.totals(batch.iloc[at:at + 200].tolist()) for at in range(0, len(batch), 200)]
            total = np.concatenate([np.zeros((0, len(names) + 1)), *parts])
            known = ~np.isnan(total[:, 0])
            total, letters = np.where(known[:, None], total[:, :-1], 0.0), total[:, -1]
            explained = known & (total.max(axis=1) >= LEAST_PER_LETTER * letters + LEAST)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            yield pd.DataFrame({"lang_pred": np.where(known, names[share.argmax(axis=1)], UNKNOWN),
                                "score": np.where(known, 1 / share.sum(axis=1), 0.0),
                                "explained": explained})

    # Spark may repeat a deterministic call for a filter on its result, with a second Python worker in each task.
    return predict.asNondeterministic() if model else lambda text: F.struct(
        F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("explained"))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = batch["text"].map(letter_words)
        yield pd.DataFrame({"lang": batch["lang"], "word": words}).explode("word").dropna().groupby(
            ["lang", "word"]).size().reset_index(name="n")


def _expected_counts(batches: Iterator[pd.DataFrame], model, block: int = 100_000) -> Iterator[pd.DataFrame]:
    """Sums of expected piece counts; words are taken together in blocks of about ``block``."""
    def sums(words: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for language, part in words.groupby("lang"):
            names, counts = part["word"].tolist(), part["n"].to_numpy(dtype=float)
            at = model.value.languages.index(language)
            total = sum(model.value.expected([names[i] for i in same], counts[same], at)
                        for same in by_length(names, 4_000))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"language": at, "piece": used, "n": total[used]})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= block:
            yield from sums(pd.concat(held))
            held, size = [], 0
    if size:
        yield from sums(pd.concat(held))


def fit_languages(labelled: DataFrame, vocabulary_path: str, max_docs: int = 2000,
                  rounds: int = 3) -> PieceModel | None:
    """Learn piece probabilities from ``text`` and ``lang``; None without labelled text.

    At most about ``max_docs`` documents of each language are used, chosen by a
    hash of their ids, so that many copies of one text cannot exceed the bound
    and a rare language is learned however large the table is.  Words are counted
    once; each round of expectation maximisation then runs over the counts in
    tasks, and only one sum for each piece and language comes back.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    shares = labelled.groupBy("lang").agg((max_docs / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    counts = written(chosen.select("lang", "text").mapInPandas(
        _word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "word-counts")
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    if not languages:
        return None
    model = PieceModel(vocabulary(vocabulary_path), languages)
    for _ in range(rounds):
        expected = counts.mapInPandas(
            partial(_expected_counts, model=spark.sparkContext.broadcast(model)), "language int, piece int, n double")
        found = expected.groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
        totals = np.zeros_like(model.probs)
        totals[found["piece"], found["language"]] = found["n"]
        model = model.improved(totals)
    return model


def identify_languages(docs: DataFrame, train: Column, vocabulary_path: str,
                       max_docs: int = 2000) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; the model learns from rows
    where ``train`` holds and predicts from the text alone.  Returns ``doc_id``,
    ``lang_pred`` and ``score``, the probability of the predicted language.  A
    null text or one without letters gives ``und`` with score 0, and so does
    every text when there is nothing to learn from.  Ties go to the language
    that comes first by name.
    """
    predict = predictor(docs.sparkSession, fit_languages(docs.where(train), vocabulary_path, max_docs))
    return docs.select("doc_id", predict(F.col("text")).alias("found")).select(
        "doc_id", "found.lang_pred", "found.score")
