"""Runs of repeated words and compression rules against plain recomputation."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm.compression import compression_rules, in_band
from lodestar.llm.periodic import periodic_runs, run_digests, runs
from tests.llm.rows import ODD, documents, prose


def plain_runs(words, times=4, least=6):
    """Every diagonal of equal words, tried lag by lag; a stretch keeps its smallest period."""
    found, n = {}, len(words)
    for lag in range(1, n // times + 1):
        at = lag
        while at < n:
            first = at
            while at < n and words[at] == words[at - lag]:
                at += 1
            if at - first + lag >= max(least, times * lag):
                found.setdefault((first - lag, at - first + lag), lag)
            at += 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def stuck_words(seed):
    """Made-up words in which some stretches repeat."""
    rng = random.Random(seed)
    words = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(90))]
    for _ in range(rng.randrange(3)):
        if words:
            a, p = rng.randrange(len(words)), rng.randrange(1, 12)
            for i in range(a, rng.randrange(a, len(words))):
                words[i] = words[a + (i - a) % p]
    return words


def test_runs_equal_brute_force():
    for seed in range(2000):
        words = stuck_words(seed)
        assert list(map(tuple, runs(np.array(words, dtype=np.int64)).tolist())) == plain_runs(words)


def test_periodic_runs_of_texts(spark):
    texts = ODD + [" ".join(map(str, stuck_words(seed))) for seed in range(60)] + ["x " * 50_000 + "a b c " * 4]
    rows = {r.doc_id: r for r in run_digests(periodic_runs(documents(spark, texts))).collect()}
    assert set(rows) == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words) if len(words) < 20_000 else [(0, 50_000, 1), (50_000, 12, 3)]
        gone = {at for s, n, q in want for at in range(s + q, s + n)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert rows[i].n_runs == len(want)
        assert rows[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert rows[i].runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in want).encode()).hexdigest()
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (rows[i].start, rows[i].length, rows[i].period) == best
        assert rows[i].exponent_milli == (1000 * best[1] // best[2] if want else None)


def test_word_rules_equal_brute_force(spark):
    lines = "one two\n\n one two\none two\n \n#a|b <c> && $"
    texts = ODD + [lines, "a b c d e", "a b c d e a b c d e f", "a a a a a a", prose(1, 300, 3), prose(2, 80) + " é|ñ"]
    rows = {r.doc_id: r for r in compression_rules(documents(spark, texts)).collect()}
    assert set(rows) == set(range(len(texts)))
    for i, text in enumerate(texts):
        words, full = (text or "").split(), [x for x in (text or "").split("\n") if x.split()]
        grams = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        twice = {at + k for at, gram in enumerate(grams) if grams.count(gram) > 1 for k in range(5)} \
            if len(words) < 5000 else set(range(len(words)))
        row = rows[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(full) - len(set(full))
        assert row.n_repeat_words == len(twice)
        assert row.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_compression_bands(spark):
    rng = random.Random(3)
    noise = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(9000))
    noise = " ".join(noise[at:at + 60] for at in range(0, 9000, 60))  # like encoded data in lines
    # Each sentence differs by a number, so no five words repeat, but the text says next to nothing.
    filler = " ".join(f"thisisoneverylongwordthatneverends{i} andthisisanotherlongone" for i in range(400))
    words = [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}"
             for _ in range(6000)]
    clean = " ".join(words)
    texts = [clean, clean[:900], clean[:150], noise, filler, clean[:9000] + " " + noise]
    rows = compression_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [True, True, True, False, False, False]
    assert in_band(10, 25) and not in_band(10_000, 100)


@pytest.mark.parametrize("run", [periodic_runs, compression_rules])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, ["a"]).where(F.lit(False))).collect() == []
