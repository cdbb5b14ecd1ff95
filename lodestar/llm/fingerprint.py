"""Document fingerprints from improbable byte windows in chained Bloom filters.

A fingerprint must survive edits, so a window starts at every byte, not at fixed
offsets.  Each window gets the entropy of its bytes.  Ordinary prose has entropies close together, so a
window's rank is how far its entropy lies from there; windows of almost one
byte are weak and never chosen.  The rarest window of each neighbourhood is a
feature.  Features go into a chain of small Bloom filters, and two chains are
compared by the bits they share beyond what chance would give.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shingles import scramble

WINDOW = 64
NEIGHBOURS = 32        # windows in a row, a power of two
TYPICAL_ENTROPY = 3.9  # bits per byte of a 64-byte window of prose
LEAST_ENTROPY = 1.0
FILTER_BITS = 2048
PROBES = 5
PER_FILTER = 128
BLOCK = 1 << 16        # windows ranked at a time
GROUP_CHARS = 1 << 20  # short texts are looked at together, up to this length

# In whole numbers, so that sums are exact wherever a window stands.
_ONE = 2.0 ** 50
_PLOGP = np.rint([0.0] + [-n / WINDOW * np.log2(n / WINDOW) * _ONE for n in range(1, WINDOW + 1)]).astype(np.int64)
_SPREAD = 4 * BLOCK

_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (np.cumprod(np.full(BLOCK + WINDOW, f, dtype=np.uint64))
                      for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))

_SHIFTS = np.arange(0, 11 * PROBES, 11, dtype=np.uint64)


def _entropy(raw: np.ndarray) -> np.ndarray:
    """Entropy of the bytes of every window of ``raw``.

    From one window to the next one byte leaves and one enters.  How often each
    of them is in its window follows from the places of equal bytes.
    """
    order, at = np.argsort(raw, kind="stable"), np.arange(raw.size)
    places = raw[order].astype(np.int64) * _SPREAD + order
    ahead, behind = np.empty_like(at), np.empty_like(at)
    ahead[order] = np.searchsorted(places, places + WINDOW) - at
    behind[order] = at + 1 - np.searchsorted(places, places - WINDOW + 1)
    entropy = np.cumsum(_PLOGP[behind] - _PLOGP[behind - 1])[WINDOW - 1:]
    entropy[1:] += np.cumsum(_PLOGP[ahead - 1] - _PLOGP[ahead])[:raw.size - WINDOW]
    return entropy / _ONE


def _hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of every window of ``raw``, whatever stands before it."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[raw] * _POWERS[:raw.size])])
    return scramble((sums[WINDOW:] - sums[:-WINDOW]) * _INVERSES[:raw.size - WINDOW + 1])


def _digest(data: bytes) -> np.ndarray:
    return np.frombuffer(hashlib.blake2b(data, digest_size=8).digest(), dtype=np.uint64)


def candidates(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: start, rank (lower is rarer) and hash of all its windows."""
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    size = max(0, raw.size - WINDOW + 1)
    rank, hashes = np.zeros(size), np.zeros(size, dtype=np.uint64)
    for at in range(0, size, BLOCK):
        part = raw[at:at + BLOCK + WINDOW - 1]
        entropy = _entropy(part)
        rank[at:at + BLOCK] = np.where(entropy < LEAST_ENTROPY, np.inf, -np.abs(entropy - TYPICAL_ENTROPY))
        hashes[at:at + BLOCK] = _hashes(part)
    found = []
    for text, end in zip(texts, ends.tolist()):
        first = end - len(text)
        own = slice(first, max(first, end - WINDOW + 1))
        found.append((np.arange(own.stop - first), rank[own], hashes[own]))
    return found


def across(data: bytes, cut: int) -> bytes:
    """The part of ``data`` that holds all windows across ``cut``."""
    return data[max(0, cut - WINDOW + 1):cut + WINDOW - 1]


def joined_candidates(size: int, cut: int, before: tuple, seam: tuple, after: tuple) -> tuple:
    """Candidates of a text of ``size`` bytes, made of two texts that meet at ``cut``.

    ``before`` and ``after`` are the candidates of any texts that begin like its
    two parts, ``seam`` those of the bytes ``across`` the cut.
    """
    left = np.searchsorted(before[0], cut - WINDOW, side="right")
    right = np.searchsorted(after[0], size - cut - WINDOW, side="right")
    return (np.concatenate([before[0][:left], seam[0] + max(0, cut - WINDOW + 1), after[0][:right] + cut]),
            *(np.concatenate([before[i][:left], seam[i], after[i][:right]]) for i in (1, 2)))


def features(data: bytes, found: tuple) -> np.ndarray:
    """Hashes of the improbable windows among the candidates ``found`` of ``data``, in text order."""
    _, rank, hashes = found
    if rank.size == 0:
        return _digest(data[:WINDOW]) if data else hashes
    # The rarest of 1, 2, 4 ... windows from each on; of equal ones the first.
    rarest, step = np.arange(rank.size), 1
    while step < min(NEIGHBOURS, rank.size):
        here, later = rarest[:-step], rarest[step:]
        rarest = np.concatenate([np.where(rank[later] < rank[here], later, here), rarest[-step:]])
        step *= 2
    chosen = np.zeros(rank.size, dtype=bool)
    chosen[rarest] = True
    strong = hashes[chosen & (rank < np.inf)]
    return np.array(list(dict.fromkeys(strong.tolist())) or hashes[:1], dtype=np.uint64)


def fingerprint(data: bytes, found: tuple | None = None) -> np.ndarray:
    """Chain of Bloom filters, one row of bits each; no row for empty data.

    ``found`` are the candidates of ``data``, if they are known.
    """
    picked = features(data, found or candidates([data])[0])
    filters = np.zeros((-(-picked.size // PER_FILTER), FILTER_BITS), dtype=bool)
    bits = (picked[:, None] >> _SHIFTS) % np.uint64(FILTER_BITS)
    filters[(np.arange(picked.size) // PER_FILTER)[:, None], bits] = True
    return filters


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: how much of the shorter chain is in the longer one.

    Each filter of the shorter chain takes its best match; the bits that two
    filters of that density share by chance are subtracted.  Two empty chains
    are alike, an empty and a filled one are not.
    """
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    shared = a.astype(np.float32) @ b.astype(np.float32).T
    chance = ones_a * ones_b / FILTER_BITS
    score = (shared - chance) / np.maximum(np.minimum(ones_a, ones_b) - chance, 1e-9)
    weight = ones_a[:, 0] / ones_a.sum()
    return round(float(np.clip(score.max(axis=1), 0.0, 1.0) @ weight), 9)


def as_text(filters: np.ndarray) -> str:
    return np.packbits(filters).tobytes().hex()


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    return "".join(_halves(text, following))


def _halves(text: str, following: str) -> tuple[str, str]:
    half = len(text) // 2
    return text[:len(text) - half], following[:half]


def _encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int, int, str]]]:
    """Rows (place, doc_id, text) in groups of limited length, or of one long text."""
    for batch in batches:
        group, chars = [], 0
        for place, doc, text in zip(batch["place"], batch["doc_id"], batch["text"]):
            group.append((place, doc, text or ""))
            chars += len(group[-1][2])
            if chars >= GROUP_CHARS:
                yield group
                group, chars = [], 0
        if group:
            yield group


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive by place and rising id, so a document's next one is the row before it."""
    before = None
    for group in _groups(batches):
        found = candidates([_encoded(text) for _, _, text in group])
        own = [(text, windows, fingerprint(_encoded(text), windows))
               for (_, _, text), windows in zip(group, found)]
        pairs = [(doc, mine, following)
                 for (place, doc, _), mine, following in zip(group, own, [before, *own]) if place % 2]
        halves = [[_encoded(half) for half in _halves(mine[0], following[0])] for _, mine, following in pairs]
        seams = candidates([across(kept + added, len(kept)) for kept, added in halves])
        rows = []
        for (doc, mine, following), (kept, added), seam in zip(pairs, halves, seams):
            changed = kept + added
            new = fingerprint(changed, joined_candidates(len(changed), len(kept), mine[1], seam, following[1]))
            rows.append((doc, len(mine[0]), hashlib.sha256(changed).hexdigest(), as_text(mine[2]), as_text(new),
                         likeness(mine[2], new), likeness(mine[2], following[2])))
        before = own[-1]
        yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                          "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_edits(docs: DataFrame, per_run: int = 500, most_runs: int = 10_000) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and with the next document.

    Documents follow each other by falling ``doc_id``; after the last comes the
    first.  The edited text has its last half replaced by the start of the next
    document.  ``docs`` needs ``doc_id`` and ``text``; a null text counts as
    empty, an empty text has the fingerprint ``''``.  Documents that share an
    id follow each other in no set order, a single document follows itself, and
    rows without an id are left out.

    Ids are cut into runs of about ``per_run`` documents at ids that exist.  The
    document at a cut also opens the next run, so each text is shuffled once
    and runs are independent.  A task reads its rows one by one, so runs may
    grow: beyond ``most_runs`` of them, which bounds the list of cuts, each
    holds more documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    count, last = docs.agg(F.count("*"), F.max("doc_id")).first()
    runs = max(1, min(count // per_run, most_runs))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / runs for i in range(1, runs)] or [1.0], 20 * runs)
                    .alias("cuts")).first()["cuts"] if runs > 1 else []
    ends = np.unique(np.array([*cuts, *([] if last is None else [last])], dtype=np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(ends)

    @F.pandas_udf("array<long>")
    def places(ids: pd.Series) -> pd.Series:
        """Odd: the document belongs to run place // 2.  Even: it only opens that run."""
        edges = shared.value
        run = np.searchsorted(edges, ids.to_numpy())
        at_cut = edges[run] == ids.to_numpy()
        return pd.Series([[2 * r + 1, 2 * ((r + 1) % edges.size)] if c else [2 * r + 1]
                          for r, c in zip(run.tolist(), at_cut)], index=ids.index)

    placed = docs.select("doc_id", "text", F.explode(places("doc_id")).alias("place"))
    return placed.repartition(F.expr("place div 2")).sortWithinPartitions("place", "doc_id").mapInPandas(
        _compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
