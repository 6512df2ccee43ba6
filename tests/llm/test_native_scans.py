"""Quality measures, licence notices and shards against plain Python."""

import random
import re
from collections import Counter

from playlens.llm import license_scan, quality_rules, sharding

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def measures(text):
    words = BLANK_WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if BLANK_WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def random_texts(n, letters, seed):
    draw = random.Random(seed)
    return [(i, "".join(draw.choice(letters) for _ in range(draw.randint(0, 60)))) for i in range(n)]


def test_measures_equal_plain_counts(spark, odd_texts):
    random_rows = spark.createDataFrame(random_texts(300, "ab |#\n\té\x0b\x1f", 1), "doc_id bigint, text string")
    for docs in (random_rows, odd_texts):
        want = Counter((r.doc_id, *measures(r.text)) for r in docs.collect())
        assert Counter(tuple(r)[:6] for r in quality_rules.measure(docs).collect()) == want


def test_filter_agrees_with_verdicts_and_keeps_columns(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(1, prose, "a"), (2, "word " * 80, "b"), (3, prose.replace(" ", "## "), "c"), (4, None, "d"), (5, "few words", "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string")
    kept = quality_rules.passing(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    assert [r.doc_id for r in quality_rules.measure(docs).where("kept").collect()] == [1]


def phrase_places(text):
    words = LICENSE_WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_are_found_at_every_place(spark, odd_texts):
    draw = random.Random(2)
    parts = ["MIT", "license", "apache", "License", "general", "public", "x", "-", " ", ".\n", "é"]
    rows = [(i, " ".join(draw.choice(parts) for _ in range(40))) for i in range(200)]
    for docs in (spark.createDataFrame(rows, "doc_id bigint, text string"), odd_texts):
        want = Counter((r.doc_id, str(phrase_places(r.text))) for r in docs.collect())
        got = Counter((r.doc_id, str((r.n_words, sorted((p.word, p.label) for p in r.places)))) for r in license_scan.scan_licenses(docs).collect())
        assert got == want


def test_wider_and_better_detections_win(spark):
    texts = {
        1: "Licensed under the Apache License, Version 2.0.", 2: "GNU Lesser General Public License version 2.1",
        3: "This work is licensed under CC BY-NC 4.0", 4: "SPDX-License-Identifier: MIT", 5: "a page about mittens",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    labels = {r.doc_id: {d.label for d in r.detections} for r in found.collect()}
    assert labels == {1: {"apache"}, 2: {"lgpl"}, 3: {"cc-by-nc"}, 4: {"mit"}, 5: set()}


def test_every_wording_is_found_by_its_own_rule(spark):
    wordings = [(label, words) for label, words, _ in license_scan.SENTENCES] + list(license_scan.TITLES)
    assert len(set(wordings)) == len(wordings) > 120 and len(license_scan.SIGNATURES) > 300
    rows = [(i, f"Some (made-up) file.\n{words.title().replace(' ', ', ', 1).replace(' ', chr(10), 2)}; and more") for i, (_, words) in enumerate(wordings)]
    rules = {(r.label, r.pattern): i for i, r in enumerate(license_scan.SIGNATURES)}
    found = {r.doc_id: [(d.label, d.priority) for d in r.detections] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: [(label, rules[label, words])] for i, (label, words) in enumerate(wordings)}


def test_shards_are_even_gapless_and_complete(spark, odd_texts):
    draw = random.Random(3)
    # A third of all rows share one text.
    rows = [(i, "copy" * 10 if i % 3 == 0 else "x" * draw.randint(0, 80) + str(i)) for i in range(3000)]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), 7).collect()
    assert sorted(r.doc_id for r in placed) == list(range(3000))
    sizes = Counter()
    slots = {}
    for r in placed:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert sharding.shard_by_bytes(odd_texts, 3).count() == odd_texts.count()


def test_empty_tables(no_texts):
    assert quality_rules.measure(no_texts).count() == 0
    assert quality_rules.passing(no_texts).count() == 0
    assert license_scan.scan_licenses(no_texts).count() == 0
    assert sharding.shard_by_bytes(no_texts, 4).count() == 0


def test_costly_rules_reject_without_letters_or_vocabulary(spark):
    # Made-up texts: numbers only, and seven words over and over in changing order.
    draw = random.Random(4)
    texts = {1: " ".join(str(i * 7919) for i in range(90)), 2: " ".join(draw.choice("one two three four five six seven".split()) for _ in range(900)),
             3: " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(90))}
    measured = quality_rules.measure(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    assert {r.doc_id for r in measured.where("kept").collect()} == {3}


def test_repeats_of_a_text_above_a_megabyte(spark):
    text = " ".join(f"w{i}" for i in range(200_000)) + " w7 w8 w9\nw7 w8 w9"
    assert len(text) > 1_000_000
    measured = quality_rules.measure(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert tuple(measured)[:6] == (1, *measures(text))
