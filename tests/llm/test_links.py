"""Near duplicates and close vectors against comparing every pair."""

import random
import re
from collections import Counter

import numpy as np

from playlens.llm import embedding_links, near_duplicates
from playlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reached(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(1, 1), (5, 3), (3, 5)]
    want = smallest_reached({n for link in links for n in link} - {1}, [x for x in links if x != (1, 1)])
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.id: r.component for r in got.collect()} == want


def test_near_duplicates_equal_all_pairs(spark, odd_texts, no_texts):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [draw.choice(vocabulary) for _ in range(40)]
    rows = []
    for i in range(300):
        if i % 3 and rows:
            words = rows[draw.randrange(len(rows))][1].split()
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        else:
            words = [draw.choice(vocabulary) for _ in range(draw.choice([2, 4, 5, 30, 120]))] + passage * (i % 2)
        rows.append((i, " ".join(words)))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = smallest_reached(sets, links)
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(r) for r in got.collect()} == {(i, len(sets[i]), root[i]) for i in sets}

    odd = Counter(tuple(r) for r in near_duplicates.group_near_duplicates(odd_texts).collect())
    assert odd == Counter({(1, 0, 1): 1, (2, 0, 2): 1, (3, 0, 3): 1, (None, 1, None): 1, (4, 2, 4): 2, (5, 1, 5): 1, (6, 1, 6): 1, (7, 3, 7): 1})
    assert near_duplicates.group_near_duplicates(no_texts).count() == 0


def test_frequent_tokens_are_counted_over_all_documents(spark):
    docs = spark.range(9000).selectExpr("id", "concat('one two three four ', id % 100) AS text")
    rare = spark.range(9000, 9040).selectExpr("id", "'seldom seen' AS text")
    frequent = near_duplicates._frequent_tokens(docs.union(rare))
    assert frequent.holders.tolist() == [90] * 100 and len(set(frequent.tokens.tolist())) == 100


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 40)
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(200, 8)).astype("f4")
    vectors[100:150] = vectors[3] + draw.normal(scale=0.15, size=(50, 8)).astype("f4")
    vectors[150:170] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, []), (906, [1.0, 2.0])]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = smallest_reached(range(200), np.argwhere(linked).tolist())
    want = {(i, int(linked[i].sum()), root[i]) for i in range(200)} | {(i, 0, i) for i, _ in odd}
    schema = "vec_id bigint, embedding array<float>"
    assert {tuple(r) for r in embedding_links.link_vectors(spark.createDataFrame(rows + odd, schema)).collect()} == want
    assert embedding_links.link_vectors(spark.createDataFrame([], schema)).count() == 0
