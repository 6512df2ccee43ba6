"""Positions in a global order, and places within groups, without sorting much in one task.

A window function without a partition would pull every row into one task, and one per group a
whole hot group.  Instead, bounds drawn from a sample of the leading sort columns cut the order into
ranges.  A first pass over these narrow columns counts the rows of each range; then every range is
sorted by itself and its rows are numbered from where the range begins.  Rows that share the leading
columns with very many others, which no bound can part, are spread by a sort of their own.

Columns sort ascending, NULL first.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from playlens.session import shared_dir

#: Rows that a range should hold, most ranges, and rows drawn for each bound.
ROWS_PER_RANGE, MAX_RANGES, DRAWN = 1_000_000, 4096, 32


def _drawn(keys: DataFrame, rows: int) -> list[str]:
    """As many rows drawn at random, in order, as JSON."""
    drawn = keys.orderBy(F.rand(1)).limit(rows)
    return [text for (text,) in drawn.orderBy("key").select(F.to_json("key", {"ignoreNullFields": "false"})).collect()]


def _with_range(df: DataFrame, leading: list[str]) -> tuple[DataFrame, list[int]]:
    """``df`` with ``_range``, which rises with ``leading``, and the ranges of one very frequent value.

    Values of a sample bound the ranges; rows equal to a bound have a range of their own.
    """
    keys = df.select(F.struct(*leading).alias("key"))
    ranges = df.sparkSession.sparkContext.defaultParallelism
    counted = Observation()
    values = _drawn(keys.observe(counted, F.count(F.lit(1)).alias("rows")), DRAWN * ranges)
    if counted.get["rows"] > ranges * ROWS_PER_RANGE:
        ranges = min(MAX_RANGES, math.ceil(counted.get["rows"] / ROWS_PER_RANGE))
        values = _drawn(keys, DRAWN * ranges)
    chosen = Counter(values[::max(1, len(values) // ranges)])
    if not chosen:
        return df.withColumn("_range", F.lit(0)), []
    schema = f"array<{keys.schema['key'].dataType.simpleString()}>"
    bounds = F.from_json(F.lit(json.dumps([json.loads(key) for key in chosen])), schema)
    # Binary search for the number of bounds below the row.
    steps, key = F.array(*[F.lit(1 << k) for k in reversed(range(len(chosen).bit_length()))]), F.struct(*leading)
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < key, at + step).otherwise(at))
    on_bound = F.coalesce(F.get(bounds, F.col("_below")) == key, F.lit(False)).cast("int")
    ranged = df.withColumn("_below", below).withColumn("_range", 2 * F.col("_below") + on_bound).drop("_below")
    return ranged, [2 * i + 1 for i, times in enumerate(chosen.values()) if times > 1]


def _ascending(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _running(sizes: DataFrame, name: str) -> DataFrame:
    """Per range the rows of all earlier ones.  One row a range, so the window is bounded."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias(name))


def _spread_places(rows: DataFrame, order: list[str]) -> DataFrame:
    """``_place`` from 1 of each row within its range, where ranges are too large for one task.

    The sorted rows are pinned by a checkpoint, so that counting and numbering see the same; a row id
    comes last in the order and parts even exact copies.
    """
    shared_dir(rows.sparkSession)
    pinned = (rows.withColumn("_tie", F.monotonically_increasing_id()).orderBy("_range", *_ascending(order), "_tie").drop("_tie")
              .checkpoint().withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    parts = pinned.groupBy("_range", "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_index").alias("_from"))
    before = Window.partitionBy("_range").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    moved = parts.select("_range", "_part", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_from") + 1).alias("_moved"))
    return pinned.join(F.broadcast(moved), ["_range", "_part"]).withColumn("_place", F.col("_index") + F.col("_moved")).select(*rows.columns, "_place")


def with_position(df: DataFrame, order: list[str], name: str = "position", leading: int = 3) -> DataFrame:
    """``df`` with the 1-based ``name`` column of its order by ``order`` put first.

    Ranges are cut by the first ``leading`` columns of ``order``.
    """
    ranged, frequent = _with_range(df, order[:leading])
    offsets = _running(ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")), "_before")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*_ascending(order)))
    often = F.col("_range").isin(frequent)
    numbered = (ranged.where(~often) if frequent else ranged).repartitionByRange("_range").withColumn("_place", place)
    if frequent:
        numbered = numbered.union(_spread_places(ranged.where(often), order))
    return numbered.join(F.broadcast(offsets), "_range").select((F.col("_before") + F.col("_place")).cast("bigint").alias(name), *df.columns)


def with_place(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with each row's 0-based place within its ``group`` by ``order``.

    A group that spans several ranges is numbered in each and moved by what its earlier ranges hold.
    """
    ranged, _ = _with_range(df, [*group, *order[:2]])
    parts = ranged.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_before", F.sum("_size").over(before)).where("_before > 0").drop("_size")
    place = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*_ascending(order))) - 1
    return (ranged.withColumn("_place", place).join(offsets, ["_range", *group], "left")
            .select(*df.columns, (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("bigint").alias(name)))
