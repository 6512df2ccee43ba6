"""Pairs of vectors within an angle of each other, found by an exact metric range join.

Sampled pivots part the vectors into cells, each vector to its nearest pivot.  By the triangle
inequality, a vector can have a partner in another cell only if its angle to that cell's pivot
is at most the cell's radius plus the angle searched for; only there is it replicated.  Cells
that hold more than a block of vectors are split.  Each pair of blocks is then compared by
itself, so memory is bounded by the block size, and returns counts and a spanning forest of the
links instead of the pairs.  Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.components import connected_components
from playlens.session import stored

#: Vectors compared with as many others in one task.
BLOCK = 4096
MAX_PIVOTS = 4096
_ROWS = 512


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """List values of equal length as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivots.T, -1, 1))


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect whatever ``linked`` connects."""
    across, found = np.ascontiguousarray(linked.T), []
    rows, columns = linked.any(axis=1), across.any(axis=1)
    while rows.any():
        ahead = [(0, int(np.argmax(rows)))]
        rows[ahead[0][1]] = False
        while ahead:
            side, node = ahead.pop()
            new = np.flatnonzero((across[node] & rows) if side else (linked[node] & columns))
            (rows if side else columns)[new] = False
            found += [(int(n), node) if side else (node, int(n)) for n in new]
            ahead += [(1 - side, int(n)) for n in new]
    return found


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the two blocks of a group, or within its one block."""
    blocks = table["block"].to_numpy()
    parts = [table.filter(pa.array(blocks == b)) for b in np.unique(blocks)]
    left, right = parts[0], parts[-1]
    a, b = _matrix(left["vector"]), _matrix(right["vector"])
    ids, copies = ([t[name].to_numpy() for t in (left, right)] for name in ("id", "copies"))
    linked = np.zeros((len(a), len(b)), dtype=bool)
    if len(parts) == 2 or bool(table["within"][0].as_py()):
        for i in range(0, len(a), _ROWS):
            linked[i:i + _ROWS] = a[i:i + _ROWS] @ b.T >= cosine
    if len(parts) == 1:
        np.fill_diagonal(linked, False)
    out = []
    for side, mask in enumerate((linked, linked.T)[:len(parts)]):
        nodes = np.flatnonzero(mask.any(axis=1))
        out += [(int(ids[side][n]), None, int(copies[1 - side][mask[n]].sum())) for n in nodes]
    out += [(int(ids[0][i]), int(ids[1][j]), 0) for i, j in _forest(linked)]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("id", "other", "links"), zip(*out) if out else ((), (), ()))})


def _pairs(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links among distinct ``vectors`` (``id``, ``vector`` of one length, ``copies``)."""
    count = vectors.count()
    wanted = min(MAX_PIVOTS, -(-count // BLOCK))
    pivots = _matrix(pa.array([r[0] for r in vectors.orderBy(F.xxhash64("id")).limit(wanted).select("vector").collect()]))
    reach = float(np.arccos(cosine)) + 1e-9

    def place(batches):
        for batch in batches:
            angles = _angles(_matrix(batch.column(1)), pivots)
            cell = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(angles.min(axis=1))],
                                             ["id", "vector", "copies", "cell", "angle"])

    placed = stored(vectors.select("id", "vector", "copies").mapInArrow(
        place, "id bigint, vector array<float>, copies bigint, cell int, angle double"), "cells")
    radius, split = np.full(len(pivots), -np.inf), np.zeros(len(pivots), dtype=np.int64)
    for row in placed.groupBy("cell").agg(F.max("angle").alias("radius"), F.count("id").alias("size")).collect():
        radius[row["cell"]], split[row["cell"]] = row["radius"], -(-row["size"] // BLOCK)
    first = np.concatenate([[0], np.cumsum(split)])
    n_blocks, owner = int(first[-1]), np.repeat(np.arange(len(pivots)), split)

    def replicate(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                cell = batch.column(3).to_numpy()
                # The block within the cell follows from the id, so that any task gives the same.
                block = first[cell] + (batch.column(0).to_numpy() * 0x9E3779B1 % (1 << 31)) % split[cell]
                near = _angles(_matrix(batch.column(1)), pivots) <= radius + reach
                near[np.arange(len(cell)), cell] = True
                row, other = np.nonzero(near[:, owner])
                pair = np.minimum(block[row], other) * n_blocks + np.maximum(block[row], other)
                sent = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair), pa.array(block[row]), pa.array(block[row] == other), *sent.columns[:3]],
                    ["pair", "block", "within", "id", "vector", "copies"])

    sent = placed.mapInArrow(replicate, "pair bigint, block bigint, within boolean, id bigint, vector array<float>, copies bigint")
    return sent.groupBy("pair").applyInArrow(lambda table: _compare(table, cosine), "id bigint, other bigint, links bigint")


def link_vectors(table: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's number of links and its component, by cosine similarity.

    Returns id, ``n_links`` (other vectors with at least this cosine) and ``component_id`` (the
    smallest id that links lead to, or its own).  A vector that is null or zero, or holds null or
    non-finite components, links with nothing, nor do vectors of different lengths.  A repeated
    row counts as another vector.  An empty table gives an empty result.  Ids are integers; only
    the two named columns are looked at.
    """
    vector = F.col("vector")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = stored(table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
                  .withColumn("key", F.when(usable, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))), "vectors")
    classes = stored(rows.where("key IS NOT NULL AND id IS NOT NULL").groupBy("key")
                     .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vector-classes")
    lengths = [r[0] for r in classes.groupBy(F.size("vector")).count().collect()]
    found = None
    for length in lengths:
        part = _pairs(classes.where(F.size("vector") == length), cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    found = stored(found, "vector-links")
    links = found.where("other IS NULL").groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = stored(classes.select("key", "id", "copies").join(links, "id", "left").join(components, "id", "left")
                   .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")), "vector-results")
    return rows.join(known, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
