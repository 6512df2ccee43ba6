"""Top-k search and whitening against numpy on whole matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.llm import spectrum, top_k_search, whitening
from playlens.llm.whole_vectors import whole_vectors

SCHEMA = "vec_id bigint, vector array<float>, row string, x string"
NAN, INF = float("nan"), float("inf")


def frame(spark, vectors, more=()):
    rows = [(i, [float(c) for c in v], "own", "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(i, v, None, None) for i, v in more], SCHEMA)


def test_components_become_integers(spark):
    table = frame(spark, [[0.5, -0.3]], [(7, None), (8, []), (9, [1.0, None]), (10, [NAN, 1.0]), (11, [INF, 1.0])])
    assert [tuple(r) for r in whole_vectors(table, "vec_id", "vector", 10, 100).collect()] == [(0, [105, 96])]
    assert whole_vectors(table.limit(0), "vec_id", "vector", 10).count() == 0


@pytest.mark.parametrize("block", [1 << 22, 300])
def test_top_k_equals_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(top_k_search, "BLOCK_VALUES", block)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 9))
    vectors[200:260] = vectors[0]
    vectors[300:320] = -np.abs(vectors[300:320])
    x = np.floor(256 * vectors.astype("f4").astype(float)).astype(int)
    want = set()
    for q in range(0, 400, 10):
        scores = x @ x[q]
        best = sorted((v for v in range(400) if v != q), key=lambda v: (-scores[v], v))[:5]
        want |= {(q, rank, v, int(scores[v])) for rank, v in enumerate(best, 1)}
    whole = whole_vectors(frame(spark, vectors), "vec_id", "vector", 256)
    assert {tuple(r) for r in top_k_search.top_k(whole, F.col("id") % 10 == 0, 5).collect()} == want


def test_top_k_of_few_odd_and_large_vectors(spark):
    schema = "id bigint, x array<bigint>"
    rows = [(0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (2, [-5, -5]), (3, [1, 2, 3]), (None, [9, 9]), (5, [2 ** 29, 2 ** 29 + 1])]
    got = top_k_search.top_k(spark.createDataFrame(rows, schema), F.col("id").isin(0, 3), 5)
    large = 2 ** 29 + 2 * (2 ** 29 + 1)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 5, large), (0, 2, 1, 11), (0, 3, 1, 11), (0, 4, 2, -15)]
    assert top_k_search.top_k(spark.createDataFrame([], schema), F.lit(True), 5).count() == 0


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(4)
    x = (draw.normal(size=(300, 6)) * [90, 50, 30, 20, 9, 0]).astype(int) + 1_000_000
    x[:, 4] = x[:, 3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = whitening.whiten(spark.createDataFrame(rows + [(900, [5])], "id bigint, x array<bigint>"), 32).toPandas()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    white = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert white.shape == (300, 4)
    assert np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), values / values.sum(), rtol=1e-12)
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (got.groupby("id").deviation.first().to_numpy() == deviation).all() and (got.n == 300).all()
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-12


def test_whitening_without_variance(spark):
    schema = "id bigint, x array<bigint>"
    assert whitening.whiten(spark.createDataFrame([], schema), 4).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], schema), 4).count() == 0


def test_roots_of_repeated_and_close_eigenvalues():
    values = [7, 7, 7, 6, 1_000_000, 1_000_001, 0, 0]
    matrix = np.diag(values).tolist()
    primes = spectrum.primes_for(matrix)
    polynomial = spectrum.combine(primes, [spectrum.polynomial_modulo(np.array(matrix), p) for p in primes])
    roots = spectrum.largest_roots(polynomial, 32)
    assert np.allclose([r / 2 ** spectrum.PLACES for r in roots], [1_000_001, 1_000_000, 7, 7, 7, 6], rtol=1e-15)
    vectors = spectrum.eigenvectors(matrix, roots)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-12
    assert np.abs(np.array(matrix) @ vectors - vectors * [r / 2 ** spectrum.PLACES for r in roots]).max() < 1e-6
