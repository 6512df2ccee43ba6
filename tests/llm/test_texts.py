"""Personal data, page text and importance resampling."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.llm import html_text, pii, quality_classifier

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"), "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in pattern.finditer(text) if valid(kind, m[0])]


@pytest.fixture(scope="module")
def model():
    return pii.train()


def test_standard_formats_equal_the_plain_patterns():
    draw = random.Random(7)
    for _ in range(20_000):
        text = "".join(draw.choice("a1.@- +(2%9") for _ in range(draw.randint(1, 40)))
        assert pii.base_spans(text) == plain_spans(text)


def test_classifier_is_precise_on_unseen_examples(model):
    x, truth, kinds = pii.examples(3000, 99)
    accepted = np.array([p >= model.thresholds[k] for p, k in zip(model.trees.probability(x), kinds)])
    assert truth[accepted].mean() > 0.97 and accepted[truth == 1].mean() > 0.8


def test_written_addresses_are_found_whatever_else_the_text_holds(model):
    # Made-up addresses.
    for address in ("ann at example (dot) com", "ann at example[dot]com", "ann at example dot com", "ann (at) example.com", "ann[at]example.com"):
        assert pii.redact(f"Please mail: {address} today", model) == "Please mail: [EMAIL] today"
    for clean in ("We met at noon.Then we left", "They looked at it. The end"):
        assert pii.redact(clean, model) == clean


def test_personal_data_of_unseen_examples_is_found(model):
    found = {kind: [] for kind in pii.GENERATORS}
    for text, true in pii.example_texts(3000, 98):
        if true:
            found[true[0]].append(true in [s[:3] for s in pii.all_spans(text, model)])
    assert np.mean(found["email"]) > 0.9 and np.mean(sum(found.values(), [])) > 0.8


def test_redaction_leaves_clean_text_alone(spark, model, odd_texts, no_texts):
    # Made-up values.
    text = 'Write to ann@example.com or +1 (275) 555-0199, token = "7702344ead31d5951ffa625c69a7546f3a470a7f".'
    assert pii.redact(text, model) == 'Write to [EMAIL] or [PHONE], token = "[SECRET]".'
    for clean in ("Version 2.0 of 2017-11-18, pages 10-20.", "no data", "", None):
        assert pii.redact(clean, model) == clean
    assert pii.find_spans(odd_texts, model).where(F.size("spans") > 0).count() == 0
    assert [r.text for r in odd_texts.select(pii.redacted(F.col("text"), model).alias("text")).collect()] == [r.text for r in odd_texts.collect()]
    assert pii.find_spans(no_texts, model).count() == 0


def test_page_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">We</div>
      <div id=main><h1>Head</h1><p>One <b>two</b>three<p>four &amp; five<br>six<ul><li>a<li>b</ul><form>x</form>
      <section class="comments"><p>bad</p></section></div><script>"</div>"</script><aside>s</aside><footer>f</footer>"""
    assert html_text.parse(page).text(frozenset()) == "Head One twothree four & five six a b"
    for cut in ("<article><p>open <b>te", "<article><p>open te<a href='x", "<article><p>open te<!-- x"):
        assert html_text.parse(cut).text(frozenset()) == "open te"
    html_text.parse("<b>" * 50_000 + "<" * 50_000)


def test_recurring_elements_are_deleted_but_copied_articles_stay(spark):
    # No tag or class names the first block as a menu; it only recurs.
    pages = [(i, f"https://a.example/{i}", f"<body><div><span>Buy now</span></div><div><p>story {i}</p></div></body>") for i in range(20)]
    pages += [(100 + i, "https://b.example/", "<body><article><p>same story</p></article></body>") for i in range(20)]
    pages += [(200, None, None), (201, "no url", ""), (201, "no url", "")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(table).collect()}
    assert got == {**{i: f"story {i}" for i in range(20)}, **{100 + i: "same story" for i in range(20)}, 200: "", 201: ""}
    assert html_text.extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", [1000, 0])
def test_a_notice_on_few_pages_of_a_large_host_is_deleted(spark, monkeypatch, broadcast):
    monkeypatch.setattr(html_text, "BROADCAST_HASHES", broadcast)
    pages = [(i, "https://a.example/", f"<body>{'<div>Closed on Monday</div>' if i < 12 else ''}<div>story {i}</div></body>") for i in range(1000)]
    pages += [(1000 + i, "https://b.example/", f"<body><div>Closed on Monday</div><div>story {1000 + i}</div></body>") for i in range(3)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"story {i}" for i in range(1000)}, **{1000 + i: f"Closed on Monday story {1000 + i}" for i in range(3)}}


def test_recurring_prose_inside_articles_is_deleted(spark):
    def page(i, story):
        return i, "https://a.example/", f"<article><h2>News</h2><p>{story} in <b>London</b> today</p><p>Subscribe to our letter</p><a href=/s>Share</a></article>"

    # Every story stands on one page, except the last, which has 20 copies.
    pages = [page(i, f"story {min(i, 20)}") for i in range(40)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"News story {min(i, 20)} in London today" for i in range(40)}


def test_sentences_common_to_many_hosts_stay(spark):
    # Made up: one saying ends articles of five hosts; each host has a letter of its own.
    pages = [(i, f"https://{'abcde'[i % 5]}.example/", f"<article><p>story {i}</p><p>Letter of {'abcde'[i % 5]}</p><p>All is well.</p></article>") for i in range(75)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"story {i} All is well." for i in range(75)}


def test_resampling_keeps_target_like_documents(spark, odd_texts, no_texts):
    draw = random.Random(8)
    good, bad = [f"g{i}" for i in range(200)], [f"b{i}!!" for i in range(200)]
    rows = [(i, " ".join(draw.choice(bad if i % 5 == 0 else good) for _ in range(100))) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 5 != 0) for i in range(0, 1000, 2)], "id bigint, good boolean")
    selection, result = quality_classifier.select(docs, labels)
    kept = {r.doc_id for r in result.where("kept").collect()}
    assert kept == {i for i in range(1000) if i % 5}
    assert {r.doc_id for r in docs.where(selection.keep(F.col("doc_id"), F.col("text"))).collect()} == kept
    assert quality_classifier.select(odd_texts, labels)[1].count() == odd_texts.count()
    assert quality_classifier.select(no_texts, labels)[1].count() == 0


def test_resampling_drops_prose_with_a_few_insults(spark):
    # Made-up texts: all share their vocabulary, and every fifth has three insults among 200 words.
    draw = random.Random(10)
    rows = []
    for i in range(1500):
        words = [f"w{int(draw.paretovariate(0.7)) % 5000}" for _ in range(draw.choice([8, 200, 200, 200]) if i % 5 else 200)]
        for _ in range(0 if i % 5 else 3):
            words[draw.randrange(len(words))] = draw.choice(["scoundrel", "knave", "Rascal"])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 5 != 0) for i in range(0, 1500, 2)], "id bigint, good boolean")
    selection, result = quality_classifier.select(docs, labels)
    kept = {r.doc_id for r in result.where("kept").collect()}
    assert sum(i % 5 == 0 for i in kept) <= 6 and sum(i % 5 != 0 for i in kept) > 1100
    assert selection.held_out_kept["good"] > 0.9 and selection.held_out_kept["rejected"] < 0.05


def test_a_few_unmarked_rejects_do_not_cost_good_documents(spark):
    # Made-up texts: every fifth has an insult, but for a few that have much praise, as the best do.
    draw = random.Random(12)
    rows = []
    for i in range(1500):
        odd = i % 250 == 0
        praise = 0.2 if odd else draw.choice([0, 0, 0.1, 0.2]) if i % 5 else 0
        words = ["splendid" if draw.random() < praise else f"w{int(draw.paretovariate(0.7)) % 5000}" for _ in range(200)]
        rows.append((i, " ".join(words + ["scoundrel"] * (i % 5 == 0 and not odd))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 5 != 0) for i in range(1500)], "id bigint, good boolean")
    kept = {r.doc_id for r in quality_classifier.select(docs, labels)[1].where("kept").collect()}
    assert sum(i % 5 != 0 for i in kept) > 1150 and sum(i % 5 == 0 for i in kept) <= 6


def test_kth_largest(spark):
    draw = random.Random(9)
    values = [draw.gauss(0, 100) for _ in range(5000)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 5000):
        threshold = quality_classifier.kth_largest(table, "v", k)
        assert sum(v >= threshold for v in values) == k
