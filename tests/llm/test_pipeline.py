"""The stages of the corpus pipeline."""

import numpy as np
import pytest

from corpus_pipeline import known_language, one_of_each_group, run, without_benchmarks
from tests.llm.rows import ODD, documents, prose

# Made-up benchmark item.
QUESTION = "A train leaves the old station with 40 km to go and Anna waits for 3 hours near the bridge"
TEXTS = ODD + [prose(i, 80, 5000) for i in range(60)] + [prose(3, 80, 5000)] * 5 + [QUESTION + " " + prose(90, 60)]


@pytest.fixture
def folder(spark, tmp_path):
    """Documents without any language, and a benchmark."""
    documents(spark, TEXTS).drop("lang").selectExpr("*", "cast(null as string) as lang").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_drop_copies_and_benchmark_items_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    single = one_of_each_group(spark, docs, folder)
    firsts = {i for i, t in enumerate(TEXTS) if not (t or "").split() or TEXTS.index(t) == i}
    assert single.columns == docs.columns and {r.doc_id for r in single.collect()} == firsts
    clean = without_benchmarks(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(TEXTS) - 1))


def test_run_shards_what_all_stages_keep(spark, folder):
    rows = run(spark, folder).collect()
    kept = [r.doc_id for r in rows]
    assert kept and len(set(kept)) == len(kept)
    assert {TEXTS[i] for i in kept} <= set(TEXTS[:-1]) and len(set(kept) & {len(ODD) + 3, *range(69, 74)}) <= 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 8 and slots == list(range(len(slots)))


def test_languages_are_corrected_and_unknown_ones_dropped(spark):
    # Made-up texts from the usual syllables of two languages.
    parts = {"en": "the th ing er ou gh and wh tion", "de": "der sch ung ich ein keit und ver zu"}
    rng = np.random.default_rng(5)
    texts = [(("en", "de")[i % 2], 3 if i % 10 > 7 else 300) for i in range(200)]
    rows = [(i, " ".join("".join(rng.choice(parts[lang].split(), 2)) for _ in range(n)), lang)
            for i, (lang, n) in enumerate(texts)]
    rows[0], rows[1] = (0, rows[0][1], "de"), (1, rows[1][1], None)  # a wrong label and a missing one
    rows += [(900, "Привет, как дела сегодня? Погода очень хорошая", None), (901, "今天天气很好我们去公园散步吧", "en"),
             (902, "12 + 3", "en"), (903, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in known_language(spark, docs, "").collect()}
    assert found == {i: lang for i, (lang, _) in enumerate(texts)}


def test_each_text_is_judged_once(spark):
    rows = [(i, prose(i, 30), "en") for i in range(20)]
    judged = known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert judged._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
