"""Near-duplicate groups by a multi-index Hamming join over MinHash signatures.

A document's set is its distinct word shingles.  Its signature has one small
symbol per hash function; two documents with similarity J differ in about a
share 1 - J of the symbols.  The signature is cut into chunks of five symbols.
By the pigeonhole principle two signatures that differ in fewer than twice as
many symbols as there are chunks have a chunk with at most one error, so every
document is indexed, per chunk, once for each position that may be wrong.
Pairs under that distance always meet in a bucket.

Buckets are not expanded into pairs:

1. Documents with equal sets are one class, which its smallest id stands for.
2. Each bucket member is compared with the bucket's smallest id only, on full
   sets, if they share several buckets.  This joins most copies of a text in
   one step; what it leaves out is up to the next.
3. Buckets that still hold several groups may hide links between them.  Their
   documents are compared by rare shingles: under any fixed order of shingles,
   two sets as similar as asked share one of their first few.  Frequent
   shingles come last in the order, so few pairs remain, and only pairs
   between different groups are compared.  Pairs whose rarest
   shingles show that too few are shared are dropped before texts are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.scratch import written
from lodestar.llm.shingles import minhashes, scramble, shingle_set

CHUNK = 5
MISS = 1e-6
CELLS = 1 << 18
SHARED_KEYS = 3


def chunk_count(percent: int, miss: float = MISS) -> int:
    """Chunks needed so that a pair at the similarity limit shares no bucket with at most ``miss``."""
    j = percent / 100
    hit = j**CHUNK + CHUNK * (1 - j) * j ** (CHUNK - 1)
    return 1 if hit >= 1 else math.ceil(math.log(miss) / math.log(1 - hit))


def _seeds(count: int) -> np.ndarray:
    return scramble(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of a signature: per chunk, one for each symbol left out."""
    chunks = signature.reshape(-1, CHUNK).astype(np.uint64)
    keys = []
    for left_out in range(CHUNK):
        key = np.arange(len(chunks), dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out + 1)
        for i in range(CHUNK):
            if i != left_out:
                key = scramble(key + chunks[:, i])
        keys.append(key)
    return np.concatenate(keys).astype(np.int64)


def smallest_partner(percent: int) -> int:
    """Sets below this size are only ever similar enough to equal sets."""
    return math.ceil(percent / (100 - percent)) if percent < 100 else 1 << 62


def _sketch(batches: Iterator[pd.DataFrame], width: int, percent: int) -> Iterator[pd.DataFrame]:
    seeds, least = _seeds(CHUNK * chunk_count(percent)), smallest_partner(percent)
    for batch in batches:
        rows = []
        for text in batch["text"]:
            s = shingle_set(text, width)
            keys = bucket_keys(minhashes(s, seeds)) if s.size >= least else []
            rows.append((s.size, int(s.sum().astype(np.int64)),
                         int(scramble(s).sum().astype(np.int64)), keys))
        made = pd.DataFrame(rows, columns=["n_shingles", "sum1", "sum2", "keys"], index=batch.index)
        yield pd.concat([batch[["doc_id"]], made], axis=1)


def _compare(batches: Iterator[pd.DataFrame], width: int, percent: int) -> Iterator[pd.DataFrame]:
    """Keep pairs whose full shingle sets are similar enough."""
    at, first = None, None
    for batch in batches:
        keep = []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != at:
                at, first = a, shingle_set(text_a, width)
            second = shingle_set(text_b, width)
            both = np.intersect1d(first, second, assume_unique=True).size
            keep.append(100 * both >= percent * (first.size + second.size - both))
        yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of class ids that hold on full sets."""
    rows = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return rows.select("a", "b", "text_a", "text_b").mapInPandas(
        partial(_compare, width=width, percent=percent), "a long, b long")


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (scramble(shingles) % np.uint64(CELLS)).astype(np.int64)


def _count_cells(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    counts = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(counts, _cells(shingle_set(text, width)), 1)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"cell": used, "n": counts[used]})


def _prefixes(batches: Iterator[pd.DataFrame], width: int, percent: int,
              counts) -> Iterator[pd.DataFrame]:
    """Each document's rarest shingles, rarest first: similar sets share one."""
    for batch in batches:
        sizes, firsts = [], []
        for text in batch["text"]:
            s = shingle_set(text, width)
            first = s.size - math.ceil(s.size * percent / 100) + 1
            order = np.lexsort((s, counts.value[_cells(s)]))[:first]
            sizes.append(s.size)
            firsts.append(s[order].astype(np.int64))
        yield batch[["doc_id", "component"]].assign(n=sizes, rare=firsts)


def _enough_shared(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose rarest shingles already show that too few are shared.

    Of two sets in one order, what follows the rarest shingles of one of them
    is all that can be shared besides the common ones among both.
    """
    side = {s: prefixes.select(F.col("doc_id").alias(s), F.col("n").alias(f"n_{s}"),
                               F.col("rare").alias(f"rare_{s}")) for s in "ab"}
    rest = F.greatest(F.col("n_a") - F.size("rare_a"), F.col("n_b") - F.size("rare_b"))
    most = F.size(F.array_intersect("rare_a", "rare_b")) + rest
    return pairs.join(side["b"], "b").join(side["a"], "a").where(
        (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _across(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different components that may be similar enough.

    Similar sets share one of their rarest shingles.  A shingle's largest
    component is paired only with its other documents, so a shingle that one
    huge group shares costs no more than its group.  At the first shingle that
    two sets share, what follows in the shorter rest must still be enough for
    the overlap that ``percent`` asks for.
    """
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = written(prefixes.select("doc_id", "component", "n", F.posexplode(
        F.slice("rare", F.lit(1), first.cast("int"))).alias("place", "key")), "rare-shingles")
    sizes = rare.groupBy("key", "component").count()
    main = sizes.groupBy("key").agg(F.count("*").alias("groups"),
                                    F.max_by("component", F.struct("count", "component")).alias("main"))
    rare = rare.join(main.where("groups > 1"), "key")
    x = rare.where("component <> main").alias("x")
    y = rare.alias("y")
    close = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) \
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) \
        & ((100 + percent) * F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
           >= percent * (F.col("x.n") + F.col("y.n"))) \
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    pairs = x.join(y, close).select(F.least("x.doc_id", "y.doc_id").alias("a"),
                                    F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    return _enough_shared(pairs, prefixes, percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for
    that document).  A text with fewer words than ``width`` is one shingle.  A
    null or empty text, or one without words, has no shingle, is linked with
    nothing and is kept.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(docs.mapInPandas(
        partial(_sketch, width=width, percent=percent),
        "doc_id long, n_shingles long, sum1 long, sum2 long, keys array<long>"), "sketches")
    same = ["n_shingles", "sum1", "sum2"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("a"))

    entries = classes.select(F.explode("keys").alias("key"), F.col("a").alias("doc_id"))
    buckets = entries.groupBy("key").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    entries = written(entries.join(buckets.where("n > 1"), "key").select("key", "doc_id", "low"),
                      "buckets")
    texts = written(docs.join(entries.select("doc_id").distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]), "bucket-texts")

    stars = entries.where("doc_id > low").select(F.col("low").alias("a"), F.col("doc_id").alias("b"))
    stars = stars.groupBy("a", "b").count().where(F.col("count") >= SHARED_KEYS)
    links = written(_links(stars, texts, width, percent), "links")
    groups = components(links)

    entries = entries.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_keys = entries.groupBy("key").agg(F.min("component").alias("c1"), F.max("component").alias("c2"))
    open_docs = entries.join(open_keys.where("c1 <> c2"), "key").select("doc_id", "component").distinct()
    left = written(texts.join(open_docs, "doc_id"), "open-texts")
    counts = np.zeros(CELLS, dtype=np.int64)
    cells = left.select("text").mapInPandas(partial(_count_cells, width=width), "cell long, n long")
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts[found["cell"].to_numpy(dtype=np.int64)] = found["n"]
    prefixes = written(left.mapInPandas(
        partial(_prefixes, width=width, percent=percent, counts=spark.sparkContext.broadcast(counts)),
        "doc_id long, component long, n long, rare array<long>"), "prefixes")
    more = _links(_across(prefixes, percent), texts, width, percent)
    groups = components(links.union(more))

    member = classes.select(*same, "a").join(groups, F.col("a") == F.col("node"), "left").select(
        *same, F.coalesce("component", "a").alias("component"))
    out = sketches.select("doc_id", *same).join(member, same, "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
