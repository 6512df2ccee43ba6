"""Approximate distinct counts and percentiles, cheaper than the exact forms.

Distinct players are estimated with Spark's HyperLogLog sketch aggregate
(``hll_sketch_agg``): each task builds a fixed-size sketch per group and the sketches are
merged after the shuffle, so the shuffle carries one sketch per task and group instead of
the distinct ids.  ``2^15`` buckets (16 KB per sketch) give a relative standard error near
0.5%, so estimates stay within 2% with a margin of about four standard errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size: 2^15 buckets.
LG_K = 15
# Percentiles reported for rows per player.
QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx keeps rank error below 1/accuracy of the group size.
ACCURACY = 10_000


def approx_players(player_col: str = "player_uid", lg_k: int = LG_K):
    """Estimated distinct non-null players, as an aggregate expression."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(player_col), lg_k)).cast("bigint")


def approx_player_count(windowed: DataFrame, player_col: str = "player_uid") -> DataFrame:
    return windowed.agg(approx_players(player_col).alias("n_players"))


def approx_daily_players(windowed: DataFrame, day_col: str = "day_id",
                         player_col: str = "player_uid") -> DataFrame:
    return windowed.groupBy(day_col).agg(approx_players(player_col).alias("n_players"))


def approx_players_per_code(log: DataFrame, code_col: str = "logtype",
                            player_col: str = "player_uid") -> DataFrame:
    rows = log.where(F.col(code_col).isNotNull() & F.col(player_col).isNotNull())
    return rows.groupBy(code_col).agg(approx_players(player_col).alias("n_players"),
                                      F.count(F.lit(1)).alias("n_events"))


def events_per_player_quantiles(day_rows: DataFrame, quantiles=QUANTILES,
                                player_col: str = "player_uid") -> DataFrame:
    """Approximate percentiles of rows per non-null player, with the exact maximum."""
    counts = (day_rows.where(F.col(player_col).isNotNull())
              .groupBy(player_col).agg(F.count(F.lit(1)).alias("c")))
    qs = [float(q) for q in quantiles]
    summary = counts.agg(F.percentile_approx("c", qs, ACCURACY).alias("vals"),
                         F.max("c").alias("max_value"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))
    return (summary.select(F.explode(pairs).alias("p"), "max_value")
            .select(F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("bigint").alias("value"),
                    F.col("max_value").cast("bigint")))
