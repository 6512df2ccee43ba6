"""Shards of nearly equal bytes by sampled splitters.

Records are ordered by a key that keeps equal texts together.  A sample drawn with chances in
proportion to record size gives quantile boundaries, the records are partitioned into the
ranges between them, and ranges that came out too full are subdivided by a sample of their own.
Running sizes within each range, added to the exact sizes of the ranges before it, give every
record its place on the line from 0 to the total size, which is cut into equal shards.  Only
boundaries and per-range totals reach the driver; both are bounded by ``MAX_RANGES``.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import stored

#: Overhead of one stored record, added to the UTF-8 bytes of its text.
RECORD_OVERHEAD = 8
MAX_RANGES = 8192
#: Sampled keys per range; more make the first boundaries more even.
KEYS_PER_RANGE = 24
#: Bits of the key that tell apart records with equal texts.
_ID_BITS = 24


def _long_array(values: list[int]) -> Column:
    """A constant array column; parsed once when the plan is optimised."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = [1 << b for b in range(len(splitters).bit_length() - 1, -1, -1)]
    table, n = _long_array(splitters), len(splitters)
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when((at + step <= n) & (F.get(table, at + step - 1) <= key), at + step).otherwise(at))


def _sampled_keys(records: DataFrame, total: int, wanted: int) -> list[int]:
    """About ``wanted`` keys, each record's chance in proportion to its size."""
    chance = F.col("size") * F.lit(wanted / max(total, 1))
    return sorted(r[0] for r in records.where(F.rand(11) < chance).select("key").collect())


def _splitters(records: DataFrame, total: int, n_ranges: int) -> list[int]:
    keys = _sampled_keys(records, total, n_ranges * KEYS_PER_RANGE)
    found = sorted({keys[i * len(keys) // n_ranges] for i in range(1, n_ranges)}) if keys else []
    limit = 2 * total // n_ranges
    for _ in range(4):
        sizes = (records.groupBy(_range_of(F.col("key"), found).alias("range"))
                 .agg(F.sum("size").alias("size"), F.min("key").alias("lo"), F.max("key").alias("hi"))
                 .where((F.col("size") > limit) & (F.col("lo") < F.col("hi"))).collect())
        if not sizes or len(found) >= MAX_RANGES:
            break
        full = [r["range"] for r in sizes]
        inside = records.where(_range_of(F.col("key"), found).isin(full))
        size = sum(r["size"] for r in sizes)
        more = _sampled_keys(inside, size, KEYS_PER_RANGE * max(2, 2 * size // max(limit, 1)))
        by_range: dict[int, list[int]] = {}
        for key in more:
            by_range.setdefault(bisect_right(found, key), []).append(key)
        new = {keys[i] for keys in by_range.values() for i in range(0, len(keys), KEYS_PER_RANGE // 2)}
        if new <= set(found):
            break
        found = sorted({*found, *new})
    return found


def shard_by_bytes(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                   records_per_range: int = 2_000_000) -> DataFrame:
    """Each record's shard (0 to ``n_shards`` - 1) and its slot there, counted from 0.

    Returns id, ``size`` (UTF-8 bytes of the text plus ``RECORD_OVERHEAD``), ``text_crc32``,
    ``shard`` and ``slot``.  Shard sizes differ by about one record.  Records with equal texts
    are neighbours, so they share a shard unless a shard border falls among them.  A null text
    counts as empty, a null id is an id like any other, repeated rows are placed one by one,
    and an empty table gives an empty result.  Other columns of ``docs`` are not looked at.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ids = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - _ID_BITS)
    records = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + RECORD_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftleft(F.shiftright(F.xxhash64(text), _ID_BITS), _ID_BITS).bitwiseOR(ids).alias("key")), "shard-records")
    total, count = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    splitters = _splitters(records, total, min(MAX_RANGES, max(16 * n_shards, count // records_per_range)))

    in_range = Window.partitionBy("range").orderBy("key", "id", "size")
    placed = stored(
        records.withColumn("range", _range_of(F.col("key"), splitters))
        .withColumn("row", F.row_number().over(in_range))
        .withColumn("bytes", F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0))), "shard-ranges")
    sums = {r["range"]: r for r in placed.groupBy("range").agg(F.max("row").alias("rows"), F.max("bytes").alias("bytes")).collect()}
    at = range(len(splitters) + 1)
    rows_before = [0, *accumulate(sums[r]["rows"] if r in sums else 0 for r in at)]
    bytes_before = [0, *accumulate(sums[r]["bytes"] if r in sums else 0 for r in at)]
    middle = F.get(_long_array(bytes_before), F.col("range")) + F.col("bytes") - F.col("size") / 2
    numbered = placed.select(
        "id", "size", "text_crc32",
        F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.lit(max(total, 1)))).cast("int").alias("shard"),
        (F.get(_long_array(rows_before), F.col("range")) + F.col("row") - 1).alias("place"))
    first = {r["shard"]: r["first"] for r in numbered.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    starts = _long_array([first.get(s, 0) for s in range(n_shards)])
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                           (F.col("place") - F.get(starts, F.col("shard"))).alias("slot"))
