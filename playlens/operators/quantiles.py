"""Exact per-group order statistics without gathering a group.

``exact_quantile`` returns, per group, the smallest value ``L`` such that at least a fraction
``q`` of the group's values are ``<= L``: the value of rank ``ceil(q * n)``.  It is a radix
select over the 64-bit value in four 16-bit digits.  Each pass counts the rows per (group,
digit) among the rows whose higher digits match the choice so far, and picks the digit that
holds the wanted rank from a sorted list of at most 65,536 digit counts per group.  No task
ever holds more than that per group, however large or skewed the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import shared_dir

_SIGN = -(1 << 63)  # flips the sign bit so that unsigned order equals signed order
LEVELS = 4
# Groups up to which the chosen digits are sent to every executor instead of moving the values.
BROADCAST_GROUPS = 100_000


def _digits(value, level: int):
    """The top ``16 * (level + 1)`` bits of the order-preserving unsigned form of ``value``."""
    shift = 48 - 16 * level
    if not shift:
        return value
    return F.shiftrightunsigned(value.bitwiseXOR(F.lit(_SIGN)), shift)


def _pick(hist: DataFrame, group_cols: list[str], rank) -> DataFrame:
    """Per group, the digit holding rank ``rank`` and the rank left inside it."""
    lists = hist.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("_d", "_c"))).alias("_h"), F.first("_k").alias("_k"))
    k = rank(lists)
    start = F.struct(F.lit(0).cast("bigint").alias("cum"), F.lit(None).cast("bigint").alias("d"),
                     F.lit(None).cast("bigint").alias("left"))

    def step(acc, x):
        reached = acc["d"].isNull() & (acc["cum"] + x["_c"] >= k)
        return (F.when(reached, F.struct((acc["cum"] + x["_c"]).alias("cum"), x["_d"].alias("d"),
                                         (k - acc["cum"]).alias("left")))
                .when(acc["d"].isNull(), F.struct((acc["cum"] + x["_c"]).alias("cum"), acc["d"].alias("d"),
                                                  acc["left"].alias("left")))
                .otherwise(acc))
    chosen = F.aggregate(F.col("_h"), start, step)
    return lists.select(*group_cols, chosen["d"].alias("_prefix"), chosen["left"].alias("_k"))


def exact_quantile(df: DataFrame, group_cols: list[str], value_col: str, q: float,
                   name: str = "quantile") -> DataFrame:
    """Per group, the smallest value with at least ``q`` of the group's values at or below it.

    The narrow (group, value) rows are checkpointed once, so that the passes read them
    without recomputing ``df``.
    """
    shared_dir(df.sparkSession)
    narrow = (df.select(*group_cols, F.col(value_col).cast("bigint").alias("_v"))
              .where(F.col("_v").isNotNull()).checkpoint(eager=True))
    fraction = F.lit(q).cast("decimal(20,10)")
    hist = (narrow.groupBy(*group_cols, _digits(F.col("_v"), 0).alias("_d"))
            .agg(F.count(F.lit(1)).alias("_c")).withColumn("_k", F.lit(None).cast("bigint")))
    # The first pass sees every row of the group, so its counts give n and the wanted rank.
    target = _pick(hist, group_cols, lambda lists: F.ceil(
        fraction * F.aggregate(F.col("_h"), F.lit(0).cast("bigint"), lambda a, x: a + x["_c"])).cast("bigint"))
    for level in range(1, LEVELS):
        target = target.checkpoint(eager=True)
        few = target.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS
        rows = (narrow.join(F.broadcast(target) if few else target, on=group_cols)
                .where(_digits(F.col("_v"), level - 1) == F.col("_prefix")))
        hist = (rows.groupBy(*group_cols, _digits(F.col("_v"), level).alias("_d"))
                .agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k")))
        target = _pick(hist, group_cols, lambda lists: F.col("_k"))
    return target.select(*group_cols, F.col("_prefix").alias(name))
