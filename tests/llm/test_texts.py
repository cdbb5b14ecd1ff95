"""Operators that look at one text at a time, and those that learn from labels."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm.decontaminate import benchmark_matches, decontaminated
from lodestar.llm.html_text import all_text, extract_main_text, main_text, weights
from lodestar.llm.language import fit_languages, identify_languages, letter_words
from lodestar.llm.licenses import TEMPLATES, align, license_notices, scan, words
from lodestar.llm.quality import Trees, quality_scores
from lodestar.llm.warc import build, derivatives, write_warc
from tests.llm.rows import ODD, documents, prose

QUESTION = "A train leaves the old station with 40 km to go and Anna waits for 3 hours near the bridge"


def test_benchmark_items_are_found_with_other_values(spark):
    other = QUESTION.replace("40", "75").replace("Anna", "Peter").replace("3 hours", "9 hours")
    mixed = QUESTION.replace("near the bridge", "near the bridge. Then 40 km more")
    texts = ODD + [prose(1, 90) + " " + QUESTION, other + " " + prose(2, 50), mixed, prose(3, 400)]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, None), (9, "short")],
                                  "item_id long, text string")
    rows = {r.doc_id: r for r in benchmark_matches(docs, items).collect()}
    first = len(ODD)
    assert set(rows) == {first, first + 1, first + 2}
    assert rows[first].exact and rows[first].coverage == 1 and not rows[first + 1].exact
    clean = decontaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 3
    assert benchmark_matches(docs, items.where("false")).count() == 0


def test_every_occurrence_of_an_item_is_judged_by_itself(spark):
    other = QUESTION.replace("40", "75").replace("Anna", "Peter").replace("3 hours", "9 hours")
    third = other.replace("75", "81").replace("Peter", "Maria")
    twice = QUESTION.replace("40 km", "3 km")  # two slots with the same value
    texts = [f"{QUESTION}. {prose(4, 30)} {other}", f"{other}. {third}", third,
             " ".join([*QUESTION.split()[:16], "quietly", *QUESTION.split()[16:]])]
    items = spark.createDataFrame([(1, QUESTION), (2, twice)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in benchmark_matches(documents(spark, texts), items).collect()}
    assert set(rows) == {(doc, item) for doc in range(4) for item in (1, 2)}
    assert [rows[doc, 1].exact for doc in range(4)] == [True, False, False, True]
    assert all(rows[doc, item].coverage == 1 for doc in range(3) for item in (1, 2))


def test_a_repeated_name_must_be_replaced_by_one_name(spark):
    asked = ("On Monday Anna buys 12 apples at the market and then Anna gives 5 of them to a friend before "
             "Anna eats 3 of the rest so how many apples does Anna still have at the end of the day")
    names = iter(["Peter", "Maria", "Oscar", "Linda"])
    mixed = " ".join(next(names) if w == "Anna" else w for w in asked.split())
    steady = asked.replace("Anna", "Peter").replace("12", "20")
    same_numbers = asked.replace("5", "12").replace("3", "12")  # equal by chance in the item only
    texts = [mixed, steady, asked, f"{mixed}. {prose(5, 40)} {steady}", f"{mixed} {asked}"]
    items = spark.createDataFrame([(1, asked), (2, same_numbers)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in benchmark_matches(documents(spark, texts), items).collect()}
    assert {doc for doc, item in rows if item == 1} == {1, 2, 3, 4}
    assert [rows[doc, 1].exact for doc in (1, 2, 3, 4)] == [False, True, False, True]
    assert rows[1, 1].consistency == 1 and 0.9 <= rows[1, 2].consistency < 1


def test_short_items_are_found_word_for_word(spark):
    asked = ["What is the capital of France?", "What is 3 plus 4?", "Add 3 4 5 6 7 8 9 10 11", "?"]
    texts = [f"{prose(i, 40)} {text} {prose(i, 9)}" for i, text in enumerate(asked)]
    texts += [asked[0], "What is the capital of Spain?", "What is 5 plus 4?", "Add 4 3 6 5 8 7 10 9 12"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    rows = benchmark_matches(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 0), (1, 1), (2, 2), (4, 0)}
    assert all(r.exact and r.coverage == 1 for r in rows)


def test_languages_of_held_out_texts(spark):
    # Made-up texts from the usual syllables of two languages.
    parts = {"en": "the th ing er ou gh and wh tion", "de": "der sch ung ich ein keit und ver zu"}
    rng = np.random.default_rng(5)
    rows = [(i, " ".join("".join(rng.choice(parts[lang].split(), 2)) for _ in range(40)), lang)
            for i in range(80) for lang in [("en", "de")[i % 2]]]
    rows += [(100 + i, t, "en") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") < 50, path).collect()}
    assert len(found) == len(rows)
    assert all(found[i].lang_pred == lang for i, _, lang in rows if 50 <= i < 80)
    assert [found[100 + i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4 and found[100].score == 0
    nothing = identify_languages(docs, F.lit(False), path)
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the thing and the other", "en") for i in range(3000)] + [
        (3000 + i, "der schein und die zeit", "de") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert fit_languages(docs, path, max_docs=20).languages == ["de", "en"]


def test_long_words_are_cut():
    assert letter_words("Ab1 " + "x" * 50) == ["▁ab", "▁" + "x" * 24, "x" * 24, "xx"]


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header class=top><a href=/>Home</a> Site name</header><nav><ul><li><a href="/a">Menu one</a></ul></nav>
<div class="cookie-notice">We use cookies to make this better</div>
<article><header><h1>Big &amp; bold</h1></header><p>First <b>par</b>agraph
  goes&nbsp;on.<p>End.<div class="ad">Buy this now</div><p>Last one.</article>
<div id="comments"><p>I liked this very much indeed</p></div><aside>More</aside><footer>&copy; us</footer>"""


def test_main_text_leaves_boilerplate_out(spark):
    want = "Big & bold\nFirst paragraph goes on.\nEnd.\nLast one."
    assert main_text(PAGE, weights({})) == want
    pages = spark.createDataFrame(
        [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p <b", "x")],
        "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert rows[1].text == want and rows[1].n_chars == len(want)
    assert [rows[i].text for i in (2, 3, 4)] == ["", "", ""] and rows[2].n_chars == 0


@pytest.mark.parametrize("change", [
    ("<body>", '<body class="no-sidebar">'), ("<article>", '<div class="sidebar-right"><article>'),
    ("<article>", '<article class="post legal">'),
    ("<article>", '<div class="related"><article class="card">Read this next</article></div><article>')])
def test_layout_classes_do_not_hide_the_article(change):
    assert main_text(PAGE.replace(*change), weights({})) == main_text(PAGE, weights({}))


@pytest.mark.parametrize("page,want", [
    ("<article><ul><li>One item<li class=ad>Buy this<li>Another item</ul>", "One item\nAnother item"),
    ("<article><table><tr><td>One<td class=notice>Buy<td>Two<tr><td>Three</table>", "One\nTwo\nThree"),
    ("<article><dl><dt>One<dd class=ad>Buy<dt>Two</dl>", "One\nTwo"),
    ("<article><ul><li>One<ul><li class=ad>Buy</ul>Two<li>Three</ul>", "One\nTwo\nThree")])
def test_items_without_an_end_tag_end_at_the_next_one(page, want):
    assert main_text(page, weights({})) == want


def test_unclosed_elements_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert main_text("<div>word " * n + "</p></b>" * n, weights({})).count("word") == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 25 * seconds(4_000) + 1


def test_main_text_does_not_depend_on_the_number_of_pages(spark):
    pages = spark.range(100).selectExpr("id page_id", "'u' url").withColumn("html", F.lit(PAGE))
    assert {r.text for r in extract_main_text(pages).collect()} == {main_text(PAGE, weights({}))}


@pytest.mark.parametrize("page", [
    "One <svg width=1 /> two <p>three", "One <svg-icon></svg-icon> two <button-group>three</button-group>",
    "One <svg><path d=''/><text>x</text></svg> two <button>x</button>three", "One two <button>three",
    "One two <select-box>three</select-box><script>x", "One two three<title>x"])
def test_only_hidden_elements_are_hidden(page):
    assert all_text(page).split() == main_text(page, weights({})).split() == ["One", "two", "three"]


def test_license_notices(spark):
    apache = TEMPLATES["Apache-2.0"].replace("except in", "only in")
    texts = ODD + [prose(1, 50) + " " + apache, f"{TEMPLATES['MIT notice']} text {TEMPLATES['MIT notice']}",
                   "the license of the software is not stated here"]
    rows = license_notices(documents(spark, texts)).collect()
    got = sorted((r.doc_id - len(ODD), r.license) for r in rows)
    assert got == [(0, "Apache-2.0"), (0, "Apache-2.0 notice"), (1, "MIT notice"), (1, "MIT notice")]


@pytest.mark.parametrize("text,name", [
    ("Released under the BSD License.", "BSD notice"), ("Licensed under CC BY 4.0.", "CC-BY-4.0 notice"),
    (TEMPLATES["GPL-3.0"].replace("version 3", "version 2"), "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.0.", "GPL-3.0 notice"),
    ("This work is licensed under the GNU General Public License, version 2.0.", "GPL-2.0 notice"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0 notice")])
def test_similar_licenses_are_told_apart(text, name):
    templates = {name: words(text) for name, text in TEMPLATES.items()}
    assert [hit[0] for hit in scan(f"Some text. {text} More text.", templates, 0.8)] == [name]


@pytest.mark.parametrize("name", ["MIT", "MIT notice", "Apache-2.0", "GPL-3.0", "BSD-3-Clause notice"])
def test_notices_in_a_row_are_all_found(name):
    text, templates = TEMPLATES[name], {name: words(TEMPLATES[name])}
    size = len(templates[name])
    hits = scan(" ".join([text] * 10), templates, 0.8)
    assert sorted(hit[2:] for hit in hits) == [(i * size, (i + 1) * size - 1) for i in range(10)]


def test_bsd_licenses_are_told_apart():
    templates = {name: words(TEMPLATES[name]) for name in ("BSD", "BSD-2-Clause", "BSD-3-Clause")}
    rest = " this software is provided by the copyright holders and contributors as is and any warranties"
    three = scan(TEMPLATES["BSD-3-Clause"] + rest, templates, 0.8)
    two = scan(TEMPLATES["BSD-2-Clause"] + " as is and any warranties", templates, 0.8)
    assert [hit[0] for hit in three] == ["BSD", "BSD-3-Clause"] and [hit[0] for hit in two] == ["BSD", "BSD-2-Clause"]


def test_alignment_rises_in_both():
    pairs = align("x a b c d y b".split(), "a b q c b d".split())
    assert [("x a b c d y b".split()[i], "a b q c b d".split()[j]) for i, j in pairs] == [
        ("a", "a"), ("b", "b"), ("c", "c"), ("d", "d")]


def test_quality_of_held_out_documents(spark):
    texts = [prose(i, 80) if i % 3 else "buy!! NOW!! " * 30 for i in range(300)] + ODD
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    rows = {r.doc_id: r.score for r in quality_scores(docs, labels, F.col("doc_id") < 200).collect()}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in rows.values())
    assert all((rows[i] > 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert {r.score for r in quality_scores(docs, labels, F.lit(False)).collect()} == {0.5}


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((Trees().fit(x[:1500], y[:1500]).predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_warc_derivatives_link_to_their_response(spark, tmp_path):
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Long: a\r\n b\r\nVia: one\r\nVia: two\r\n\r\n<p>Hello &amp; bye</p>"
    name, record = build("response", {"WARC-Target-URI": "http://example.org/", "WARC-Date": "2024-01-01T00:00:00Z"},
                         "application/http", http)
    rows = spark.createDataFrame([(1, record), (2, None), (3, "broken"), (4, record.replace("response", "request"))],
                                 "page_id long, record string")
    made = derivatives(rows)
    got = {r.kind: r for r in made.collect()}
    assert set(got) == {"metadata", "conversion"} and made.count() == 2
    assert all(r.refers_to == name and f"WARC-Refers-To: {name}\r\n" in r.record for r in got.values())
    assert got["conversion"].record.endswith("\r\n\r\nHello & bye")
    assert "http-x-long: a b\r\nhttp-via: one\r\nhttp-via: two\r\n" in got["metadata"].record
    write_warc(made, str(tmp_path / "out"))
    files = spark.read.text(str(tmp_path / "out"), wholetext=True).collect()
    assert "".join(f.value for f in files).count("WARC/1.1\r\n") == 2


@pytest.mark.parametrize("run", [license_notices, lambda d: benchmark_matches(d, d.selectExpr("doc_id item_id", "text"))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, ["a"]).where("false")).collect() == []
