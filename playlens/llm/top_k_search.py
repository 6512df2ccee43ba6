"""The vectors with the highest inner products with each query, found exactly.

A score is the sum of partial scores over slices of the dimensions.  The search takes three
phases, so that hardly more than the results is ever sent between tasks:

1. Every block of vectors gives, for each query, the exact scores of those that lead its slices.
   The k-th highest of these over all blocks is a safe cutoff: no result scores less.
2. The cutoff goes back to the blocks.  A vector that reaches it must reach an equal share of it in
   at least one slice; all others are passed over.
3. The scores of the vectors so collected are completed from their other slices, and each query's
   highest are kept.

Queries and vectors meet in blocks of bounded size, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.whole_vectors import as_matrix
from playlens.session import stored

#: Parts of the dimensions that are scored by themselves.
SLICES = 2
#: Numbers in a block of vectors or queries; more vectors than this fills go to more blocks.
BLOCK_VALUES = 1 << 22
#: Scores computed at once.
_SCORES = 1 << 21


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of queries (the first one's place) and their partial scores: slice, query, vector."""
    width = queries.shape[1]
    # Double precision multiplies fastest and is exact up to 2^53.
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * width
    kind = np.float64 if largest < 2 ** 53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    cuts = [width * s // SLICES for s in range(SLICES + 1)]
    step = max(1, _SCORES // len(vectors))
    for start in range(0, len(queries), step):
        run = queries[start:start + step]
        yield start, np.stack([run[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:])]).astype(np.int64)


def _sides(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_query = table["query"]
    return table.filter(is_query), table.filter(pc.invert(is_query))


def _leaders(table: pa.Table, k: int) -> pa.Table:
    """Exact scores of the ``k`` vectors that lead each slice, for every query of a block pair."""
    queries, vectors = _sides(table)
    out = [(np.zeros(0, dtype=np.int64),) * 2]
    if len(queries) and len(vectors):
        own, names = queries["row"].to_numpy(), vectors["row"].to_numpy()
        for start, parts in _partial_scores(as_matrix(queries["x"]), as_matrix(vectors["x"])):
            rows = own[start:start + parts.shape[1]]
            n = min(k + 1, len(names))
            lead = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1)
            lead.sort(axis=1)
            fresh = np.ones(lead.shape, dtype=bool)
            fresh[:, 1:] = lead[:, 1:] != lead[:, :-1]
            fresh &= names[lead] != rows[:, None]
            scores = np.take_along_axis(parts.sum(axis=0), lead, axis=1)
            out.append((np.broadcast_to(rows[:, None], lead.shape)[fresh], scores[fresh]))
    row, score = (np.concatenate(c) for c in zip(*out))
    return pa.table({"row": row, "score": score})


def _above_cutoff(table: pa.Table, k: int) -> pa.Table:
    """The best ``k`` vectors of a block pair for each query, of those that reach its cutoff."""
    queries, vectors = _sides(table)
    out = [(np.zeros(0, dtype=np.int64),) * 3]
    if len(queries) and len(vectors):
        vectors = vectors.sort_by([("id", "ascending")])
        own, names, ids = queries["row"].to_numpy(), vectors["row"].to_numpy(), vectors["id"].to_numpy()
        cutoff = queries["cutoff"].to_numpy(zero_copy_only=False)
        for start, parts in _partial_scores(as_matrix(queries["x"]), as_matrix(vectors["x"])):
            rows, least = own[start:start + parts.shape[1]], cutoff[start:start + parts.shape[1]]
            # A cutoff is exact in double precision up to 2^53 and rounded down beyond.
            share = np.nextafter(least, -np.inf)[:, None] / SLICES
            q, v = np.nonzero((parts >= share).any(axis=0) & (names != rows[:, None]))
            score = sum(p[q, v] for p in parts)
            enough = score >= np.nextafter(least, -np.inf)[q]
            q, v, score = q[enough], v[enough], score[enough]
            # Vectors are in order of their ids, so the first of equal scores has the smallest.
            by = np.lexsort((v, -score, q))
            q, v, score = q[by], v[by], score[by]
            first = np.searchsorted(q, q)
            best = np.arange(len(q)) - first < k
            out.append((rows[q[best]], ids[v[best]], score[best]))
    row, vector, score = (np.concatenate(c) for c in zip(*out))
    return pa.table({"row": row, "vec_id": vector, "score": score})


def _highest(scores: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows of every query, numbered from 1 (``rank``)."""
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), *order))).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """For each query its ``k`` highest scores: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``id`` and ``x`` (integers); rows for which the column ``is_query`` holds are the
    queries, and every row but a query's own is searched.  Equal scores rank by the smaller id.  A
    query with fewer than ``k`` others gets them all.  Vectors of another length than the query's
    are not compared with it; rows with a null id take no part; a repeated row counts as another
    vector, and as another query.  An empty table gives an empty result.  Scores must fit 64 bits.
    """
    rows = stored(vectors.where("id IS NOT NULL").select(
        F.monotonically_increasing_id().alias("row"), F.col("id").cast("bigint").alias("id"), "x", F.size("x").alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "search-vectors")
    sizes = rows.agg(F.max("width"), F.count("row"), F.count_if("asks")).first()
    width, count, asked = (int(n or 0) for n in sizes)
    per_block = max(1, BLOCK_VALUES // max(1, width))
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    n_vectors, n_queries = max(parallel, -(-count // per_block)), max(1, -(-asked // per_block))

    def place(into: int):
        return F.pmod(F.xxhash64("row"), F.lit(into)).cast("int")

    def every(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    searched = rows.select("width", place(n_vectors).alias("block"), every(n_queries).alias("asking"), F.lit(False).alias("query"),
                           "row", "id", "x", F.lit(None).cast("double").alias("cutoff"))

    def meet(queries: DataFrame, body, schema: str) -> DataFrame:
        asking = queries.select("width", place(n_queries).alias("asking"), F.lit(True).alias("query"), "row", "id", "x", "cutoff")
        sent = searched.unionByName(asking.withColumn("block", every(n_vectors)))
        return sent.groupBy("width", "block", "asking").applyInArrow(lambda table: body(table, k), schema)

    queries = rows.where("asks").withColumn("cutoff", F.lit(None).cast("double"))
    gathered = _highest(meet(queries, _leaders, "row bigint, score bigint"), k)
    # A query with fewer than k scores so far may have results of any score.
    cutoffs = gathered.groupBy("row").agg(F.when(F.count("score") == k, F.min("score")).otherwise(float("-inf")).cast("double").alias("cutoff"))
    known = stored(queries.drop("cutoff").join(cutoffs, "row"), "search-cutoffs")
    found = _highest(meet(known, _above_cutoff, "row bigint, vec_id bigint, score bigint"), k, "vec_id")
    return (found.join(rows.where("asks").select("row", F.col("id").alias("query_id")), "row")
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
