"""Word shingles as 64-bit hashes, and MinHash sketches of shingle sets."""

from __future__ import annotations

import numpy as np
import pandas as pd

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ascii_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; one for the whole text if it is shorter."""
    if hashes.size == 0:
        return hashes
    width = min(width, hashes.size)
    last = hashes.size - width + 1
    out = np.zeros(last, dtype=np.uint64)
    for i in range(width):
        out = scramble(out + hashes[i:i + last])
    return out


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text; empty without words."""
    return np.unique(windows(word_hashes(ascii_words(text)), width))


def minhashes(shingles: np.ndarray, seeds: np.ndarray, block: int = 4096) -> np.ndarray:
    """For each odd seed, the top 32 bits of the smallest product with a shingle hash."""
    low = np.full(seeds.size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, shingles.size, block):
        np.minimum(low, (shingles[at:at + block, None] * seeds).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)
