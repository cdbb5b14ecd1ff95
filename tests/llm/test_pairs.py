"""Near duplicates, shards, mixing and fingerprints against plain recomputation."""

import hashlib
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from lodestar.llm.fingerprint import (across, as_text, candidates, edited, fingerprint, fingerprint_edits,
                                      joined_candidates, likeness)
from lodestar.llm.mixing import describe, mix_sources, rake
from lodestar.llm.near_dedup import chunk_count, near_duplicates
from lodestar.llm.sharding import balanced_shards
from tests.llm.rows import ODD, documents, prose


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_groups(texts, width, percent):
    sets, group = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def family(seed, copies):
    """A text and copies of it with more and more changed words."""
    rng, words = random.Random(seed), prose(seed, 120, 5000).split()
    out = []
    for i in range(copies):
        changed = list(words)
        for _ in range(i % 9):
            changed[rng.randrange(len(changed))] = f"x{rng.random()}"
        out.append(" ".join(changed))
    return out


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    texts = ODD + family(1, 40) + family(2, 15) + [prose(i, 50) for i in range(20)] + family(1, 3)
    rows = {r.doc_id: r for r in near_duplicates(documents(spark, texts), width, percent).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(texts, width, percent)
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(shingles(t, width)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def page(seed, changed):
    """A page of one template in which a share of the words takes one of three values."""
    rng = random.Random(seed)
    return " ".join(f"v{rng.randrange(3)}" if rng.random() < changed else f"t{i}" for i in range(60))


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_pages_of_one_template_equal_brute_force(spark, width, percent):
    texts = [page(i, 0.15) for i in range(400)] + [page(i, 0.02) for i in range(30)] + ODD
    texts += [t + " end" for t in texts[:40]]
    rows = {r.doc_id: r for r in near_duplicates(documents(spark, texts), width, percent).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == brute_groups(texts, width, percent)


def test_more_chunks_for_lower_similarity():
    assert chunk_count(100) == 1 < chunk_count(85) < chunk_count(80)


@pytest.mark.parametrize("most_common", [1, 10, 1000])
def test_shards_hold_near_equal_bytes(spark, most_common):
    texts = ODD + [prose(i, 20 + i % 90) for i in range(400)] + ["copy of a text"] * 200
    rows = balanced_shards(documents(spark, texts), shards=5, per_slot_group=10, most_common=most_common).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    homes = {t: {r.shard for r in rows if texts[r.doc_id] == t} for t in set(texts)}
    assert sum(len(shards) - 1 for shards in homes.values()) <= 4
    sums = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(sums) - min(sums) <= 2 * max(r.size for r in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_targets(spark):
    texts = ODD + [prose(i, 100) for i in range(300)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 220, "big").otherwise("small"))
    even = {m: docs.select(m).distinct().withColumn("share", F.lit(0.5)) for m in ("source", "lang")}
    rows = mix_sources(describe(docs), rate=0.4, targets=even).collect()
    assert len(rows) == len(texts) and all(0 <= r.probability <= 1 for r in rows)
    sums = {s: sum(r.tokens * r.probability for r in rows if r.source == s) for s in ("big", "small")}
    assert sums["small"] == pytest.approx(sums["big"], rel=0.05)


def plain_rake(cells, targets, highest):
    """Weights by iterative proportional fitting until nothing changes; cells are (source, lang, topic, tokens)."""
    total, weight = sum(c[3] for c in cells), [1.0] * len(cells)
    for _ in range(2000):
        for at, target in enumerate(targets):
            now = {v: sum(c[3] * w for c, w in zip(cells, weight) if c[at] == v) for v in target}
            weight = [min(highest, w * target[c[at]] * total / now[c[at]]) for c, w in zip(cells, weight)]
    return weight


def test_every_margin_meets_its_target(spark):
    rng = random.Random(6)
    cells = [(s, lang, t, rng.randrange(1, 2000) * (9 if s == lang == "a" else 1))
             for s in "abc" for lang in "ab" for t in (0, 1)]
    shares = [{"a": 0.2, "b": 0.3, "c": 0.5}, {"a": 0.5, "b": 0.5}, {0: 0.6, 1: 0.4}]
    rows = spark.createDataFrame(cells, "source string, lang string, topic long, tokens long")
    targets = {m: spark.createDataFrame(list(x.items()), f"{m} {kind}, share double")
               for m, kind, x in zip(("source", "lang", "topic"), ("string", "string", "long"), shares)}
    found = {(r.source, r.lang, r.topic): r.weight for r in rake(rows, targets, highest=50.0).collect()}
    total = sum(c[3] for c in cells)
    for at, share in enumerate(shares):
        for value, wanted in share.items():
            got = sum(c[3] * found[c[:3]] for c in cells if c[at] == value) / total
            assert got == pytest.approx(wanted, rel=0.011)
    assert [found[c[:3]] for c in cells] == pytest.approx(plain_rake(cells, shares, 50.0), rel=0.03)


def test_values_outside_a_target_are_kept(spark):
    docs = documents(spark, [prose(i, 100) for i in range(200)] + ODD).withColumn(
        "source", F.when(F.col("doc_id") < 60, "a").when(F.col("doc_id") < 160, "b"))
    only = spark.createDataFrame([("a", 0.5), ("b", 0.5), ("absent", 0.3)], "source string, share double")
    rows = mix_sources(describe(docs), rate=0.4, targets={"source": only}).collect()
    assert len(rows) == 200 + len(ODD)
    sums = [sum(r.tokens * r.probability for r in rows if r.source == s) for s in ("a", "b", None)]
    assert sums[0] == pytest.approx(sums[1], rel=0.02)
    assert sums[2] == pytest.approx(0.4 * sum(r.tokens for r in rows if r.source is None), rel=0.02)


def test_fingerprints_follow_the_next_document(spark):
    texts = ODD + [prose(i, 300, 10**6) for i in range(30)]
    rows = {r.doc_id: r for r in fingerprint_edits(documents(spark, texts), per_run=7).collect()}
    for i, text in enumerate(texts):
        changed = edited(text or "", texts[i - 1] or "")
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        own, new, following = (fingerprint(t.encode()) for t in (text or "", changed, texts[i - 1] or ""))
        assert (rows[i].fingerprint, rows[i].edited_fingerprint) == (as_text(own), as_text(new))
        assert (rows[i].near_edited, rows[i].near_next) == (likeness(own, new), likeness(own, following))
        assert rows[i].n_chars == len(text or "") and 0 <= rows[i].near_next <= 1
    assert rows[5].fingerprint == rows[6].fingerprint and rows[6].near_next == 1
    assert rows[0].fingerprint == "" and rows[1].near_next == 1
    assert rows[20].near_next < 0.2 < rows[20].near_edited < 0.8


def plain_entropy(window):
    return -sum(window.count(b) / 64 * math.log2(window.count(b) / 64) for b in set(window))


def test_candidates_rank_windows_by_entropy():
    data = (prose(4, 2000, 10**6) + "a" * 200).encode()
    starts, rank, _ = candidates([data])[0]
    for at, found in zip(starts.tolist(), rank.tolist()):
        entropy = plain_entropy(data[at:at + 64])
        assert found == (math.inf if entropy < 1 else pytest.approx(-abs(entropy - 3.9)))
    assert starts.tolist() == list(range(len(data) - 63))


@pytest.mark.parametrize("first,second", [(0, 500), (3, 40), (63, 64), (64, 63), (700, 0), (900, 800)])
def test_joined_candidates_equal_those_of_the_whole(first, second):
    a, b = prose(1, 400, 10**6).encode(), prose(2, 400, 10**6).encode()
    data = a[:first] + b[:second]
    before, after, seam, whole = candidates([a, b, across(data, first), data])
    joined = joined_candidates(len(data), first, before, seam, after)
    assert [x.tolist() for x in joined] == [x.tolist() for x in whole]
    assert [x.tolist() for x in whole] == [x.tolist() for x in candidates([data])[0]]


def test_likeness_of_a_lightly_edited_text():
    text = prose(3, 2000, 10**6)
    a, b = fingerprint(text.encode()), fingerprint(text.replace("w77", "v77").encode())
    assert likeness(a, a) == 1 and likeness(a, b) > 0.7


@pytest.mark.parametrize("run", [
    near_duplicates, balanced_shards, fingerprint_edits, lambda d: mix_sources(describe(d))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, ["a"]).where("false")).collect() == []
