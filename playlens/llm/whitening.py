"""Whitening: vectors turned to the directions of their covariance, each of unit variance.

Sums and products of integer components are exact, so the covariance is the same however the
vectors are spread over tasks.  Its eigenvalues are roots of its exact characteristic polynomial,
which Spark computes modulo one prime a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import spectrum
from playlens.llm.whole_vectors import as_matrix
from playlens.session import stored

#: Rows whose products are summed at once.
_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors less ``origin`` have the component ``sums``; ``directions`` are the
    components as columns, and ``roots`` their eigenvalues times ``n`` squared."""

    n: int
    origin: np.ndarray
    sums: np.ndarray
    directions: np.ndarray
    roots: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, in whole numbers."""
        moved = x - self.origin
        if float(np.abs(moved).max(initial=0)) * self.n < 2 ** 62:
            return moved * self.n - self.sums.astype(np.int64)
        return moved.astype(object) * self.n - self.sums

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) @ self.directions / np.sqrt(self.roots)


def _totals(rows: DataFrame, width: int, make: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows, as ``kind``, of the ``width`` numbers that ``make`` gives for a matrix of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                total = total + make(as_matrix(batch.column(0).slice(start, _ROWS)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array([str(t) for t in total])], ["place", "total"])

    sums = rows.select("x").mapInArrow(run, "place int, total string").groupBy("place").agg(F.sum(F.col("total").cast(kind)).alias("total"))
    values = np.zeros(width, dtype=object)
    for row in sums.collect():
        values[row["place"]] = int(row["total"]) if isinstance(row["total"], Decimal) else row["total"]
    return values


def _scatter(rows: DataFrame, origin: np.ndarray) -> tuple[int, np.ndarray, list[list[int]]]:
    """Number of vectors, their sums, and ``n`` squared times their covariance, all exact."""
    width = len(origin)

    def exact(x: np.ndarray) -> np.ndarray:
        x = x - origin
        small = float(np.abs(x).max(initial=0)) ** 2 * len(x) < 2 ** 53
        x = x.astype(np.float64 if small else object)
        products = (x.T @ x).reshape(-1)
        return np.concatenate([[len(x)], *(part.astype(np.int64).astype(object) if small else part for part in (x.sum(axis=0), products))])

    totals = _totals(rows, 1 + width + width * width, exact, "decimal(38,0)")
    n, sums, products = totals[0], totals[1:width + 1], totals[width + 1:].reshape(width, width)
    return n, sums, (products * n - np.outer(sums, sums)).tolist()


def _polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The characteristic polynomial of ``matrix``, from its remainders modulo as many primes as it takes."""
    primes = spectrum.primes_for(matrix)
    parts = min(len(primes), spark.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for place in batch.column(0).to_pylist():
                p = primes[place]
                found.append(spectrum.polynomial_modulo(np.array([[c % p for c in row] for row in matrix], dtype=np.int64), p).tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "remainders"])

    rows = spark.range(0, len(primes), 1, parts).mapInArrow(run, "id bigint, remainders array<bigint>").orderBy("id").collect()
    return spectrum.combine(primes, (r["remainders"] for r in rows))


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` directions of ``rows`` (``x``: integers, of one length), by falling variance.

    Directions without any variance are left out; None where there is no other.
    """
    first = rows.select("x").first()
    if first is None:
        return None
    origin = np.array(first["x"], dtype=np.int64)
    n, sums, matrix = _scatter(rows, origin)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if trace == 0:
        return None
    roots = spectrum.largest_roots(_polynomial(rows.sparkSession, matrix), components)
    ones = 1 << spectrum.PLACES
    return Whitening(n, origin, sums, spectrum.eigenvectors(matrix, roots), np.array([r / ones for r in roots]),
                     np.array([r / (trace * ones) for r in roots]))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest entry of the covariance of the whitened ``rows`` less the identity."""
    size = len(model.roots)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whitened(model.centred(x))
        return np.concatenate([white.sum(axis=0), (white.T @ white).reshape(-1)])

    totals = _totals(rows, size + size * size, products, "double").astype(np.float64) / model.n
    return float(np.abs(totals[size:].reshape(size, size) - np.outer(totals[:size], totals[:size]) - np.eye(size)).max())


def apply(rows: DataFrame, model: Whitening, error: float) -> DataFrame:
    """Per row and direction the whitened value, with the figures of the row and of the fit."""
    size = len(model.roots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                centred = model.centred(as_matrix(batch.column(1)))
                if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 2 ** 63:
                    centred = centred.astype(object)
                deviation = [int(d) if d < 2 ** 63 else None for d in (centred * centred).sum(axis=1)]
                row = pa.array(np.repeat(np.arange(batch.num_rows), size))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(row), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(row), model.n)), pa.array(deviation, pa.int64()).take(row),
                    pa.array(model.whitened(centred).reshape(-1)), pa.array(np.tile(model.explained, batch.num_rows)),
                    pa.array(np.full(len(row), error))], _COLUMNS)

    return rows.select("id", "x").mapInArrow(run, _SCHEMA)


_COLUMNS = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
_SCHEMA = "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Every vector's whitened value on each of the first ``components`` directions of all vectors.

    ``vectors`` has ``id`` and ``x`` (integers).  Returns ``id``, ``component`` from 1, ``n`` (vectors
    fitted), ``deviation`` (squared length of ``n`` times the distance from the mean; null beyond 64
    bits), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` of the whole.
    Directions without variance have no rows, so equal or single vectors and an empty table give an
    empty result.  Vectors of different lengths are fitted apart.  A repeated row counts again; a null
    id stays null.
    """
    rows = stored(vectors.select(F.col("id").cast("bigint").alias("id"), "x", F.size("x").alias("width")), "vectors-to-whiten")
    result = vectors.sparkSession.createDataFrame([], _SCHEMA)
    for (width,) in rows.select("width").distinct().orderBy("width").collect():
        part = rows.where(F.col("width") == width)
        model = fit(part, components)
        if model is not None:
            result = result.union(apply(part, model, identity_error(part, model)))
    return result
