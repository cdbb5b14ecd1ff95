"""Mix sources to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic.  Cell weights are
scaled to each target in turn until all of them hold, with a limit on every
weight, so that each document's weight is also a valid sampling probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import written
from lodestar.llm.shingles import ascii_words, word_hashes
from lodestar.session import materialized

MARGINS = ("source", "lang", "topic")
TOPIC_BITS = 3


def _topic(hashes: np.ndarray) -> int:
    """Documents with a similar vocabulary get the same few sign bits."""
    signs = np.unique(hashes)[:, None] >> np.arange(40, 40 + TOPIC_BITS, dtype=np.uint64) & np.uint64(1)
    return int((2 * signs.sum(axis=0) > len(signs)) @ (1 << np.arange(TOPIC_BITS)))


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = ascii_words(text)
            rows.append((len(words), _topic(word_hashes([w for w in words if len(w) > 4]))))
        made = pd.DataFrame(rows, columns=["tokens", "topic"], index=batch.index, dtype="int64")
        yield pd.concat([batch[["doc_id", "source", "lang"]], made], axis=1)


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokens`` (words) and ``topic`` (vocabulary class) of whole texts."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text").mapInPandas(
        _describe, "doc_id long, source string, lang string, tokens long, topic long")


def _joined(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Equi-join in which null matches null."""
    return left.join(right.withColumnRenamed(on, "_on"), F.col(on).eqNullSafe(F.col("_on"))).drop("_on")


def completed(cells: DataFrame, margin: str, target: DataFrame) -> DataFrame:
    """A share for every value that the cells have: values that ``target`` does not list keep theirs.

    The listed shares are scaled to fill the rest.  Listed values without any
    token are left out of it.
    """
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("n"))
    both = sums.join(target.withColumnRenamed(margin, "_on"), F.col(margin).eqNullSafe(F.col("_on")), "left").select(
        margin, "n", F.when(F.col("n") > 0, F.col("share")).alias("share"))
    all_ = both.agg(F.sum("n").alias("all"), F.sum("share").alias("listed"),
                    F.sum(F.when(F.col("share").isNull(), F.col("n")).otherwise(0)).alias("unlisted"))
    rest = 1 - F.col("unlisted") / F.greatest("all", F.lit(1))
    return both.crossJoin(F.broadcast(all_)).select(margin, F.coalesce(
        F.col("share") / F.greatest("listed", F.lit(1e-9)) * rest,
        F.col("n") / F.greatest("all", F.lit(1))).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], highest: float, rounds: int = 30,
         tolerance: float = 0.01) -> DataFrame:
    """Add ``weight`` to ``cells``, so that weighted tokens meet every target share.

    ``targets`` has for each margin a table of its values and their ``share``.
    Weights stay at ``highest`` or below; a target that would need more is met
    as far as that allows.  Stops when one round changes no margin by more than
    its part of ``tolerance``, so none is off by more than that in the end.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumns({"weight": F.lit(1.0), "off": F.lit(0.0)})
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for margin, target in targets.items():
            now = cells.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            wanted = F.col("share") * total
            scale = _joined(now, target, margin).select(
                margin, F.when(F.col("now") > 0, wanted / F.col("now")).otherwise(1.0).alias("scale"))
            cells = _joined(cells, scale, margin).withColumns({
                "weight": F.least(F.col("weight") * F.col("scale"), F.lit(highest)),
                "off": F.greatest("off", F.abs(F.col("scale") - 1))}).drop("scale")
        cells = written(cells, "raked")  # read back with its real size, which a checkpoint would not have
        off = cells.agg(F.max("off")).first()[0]
        if off is None or off <= tolerance / len(targets):
            break
    return cells.drop("off")


def tempered(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares in proportion to the observed ones raised to ``power``: below 1, rare values gain."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("n"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("n").alias("all")))).select(
        margin, (F.col("n") / F.greatest("all", F.lit(1e-9))).alias("share"))


def mix_sources(described: DataFrame, rate: float = 0.5, power: float = 0.7,
                targets: dict[str, DataFrame] | None = None, seed: int = 7) -> DataFrame:
    """Sampling probability and decision for every document.

    ``described`` has ``doc_id``, ``source``, ``lang``, ``topic`` and ``tokens``.
    Returns these with ``probability`` and ``kept``.  About ``rate`` of all
    tokens are kept, in the proportions of ``targets`` or else of
    :func:`tempered`; values that a given target does not list keep their share.  The decision depends on the id and ``seed`` alone.  Null
    sources and languages are values of their own.  Documents without tokens
    weigh nothing in the targets and share the probability of their cell.
    """
    described = written(described, "described")
    cells = written(described.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = {m: completed(cells, m, t) for m, t in targets.items()} if targets else {
        m: tempered(cells, m, power) for m in MARGINS}
    targets = {m: materialized(t) for m, t in targets.items()}
    cells = rake(cells, targets, highest=1 / rate)
    same = [described[m].eqNullSafe(cells[m]) for m in MARGINS]
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return described.join(cells.withColumnRenamed("tokens", "cell_tokens"), same).select(
        *(described[c] for c in described.columns),
        (F.col("weight") * rate).alias("probability")).withColumn("kept", chance < F.col("probability"))
