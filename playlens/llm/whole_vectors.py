"""Vectors of floating-point components as vectors of integers, on which results are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int, offset: int = 0) -> DataFrame:
    """``id`` and ``x``, with ``floor(scale * c) + offset`` for every component ``c`` of a vector.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    """
    vector = F.col("vector")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return (table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.coalesce(usable, F.lit(False)))
            .select("id", F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c) + F.lit(offset)).alias("x")))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of an integer matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
