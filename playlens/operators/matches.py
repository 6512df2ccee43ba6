"""Results of settled matches, read from the payload of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.calendar import epoch_ms, local_date
from playlens.operators.quality import dedup_log

SETTLED = 9


def map_results(log: DataFrame, tz: str, start_ms: int, end_ms: int) -> DataFrame:
    """Per local date in [``start_ms``, ``end_ms``) and map: results, players, wins and mean kills.

    A repeated event counts once, as it first arrived.  A result whose payload lacks the map, or
    is no JSON object, belongs to the NULL map.
    """
    # Payloads are long, so only events that have a copy with the code are deduplicated.
    settled = log.where(F.col("logtype") == SETTLED).select("log_id").distinct()
    events = dedup_log(log.join(settled, "log_id", "left_semi"))
    ms = epoch_ms(events, "time_ms")
    results = (events.where((F.col("logtype") == SETTLED) & (ms >= start_ms) & (ms < end_ms))
               .select(local_date(ms, tz).alias("event_date"), "player_uid",
                       F.from_json("detail", "map string, rank bigint, kills bigint").alias("result")))
    return results.groupBy("event_date", F.col("result.map").alias("map")).agg(
        F.count(F.lit(1)).alias("n_results"), F.count_distinct("player_uid").alias("n_players"),
        F.count(F.when(F.col("result.rank") == 1, True)).alias("n_wins"), F.avg("result.kills").alias("avg_kills"))
