"""Players' sittings: runs of events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.calendar import epoch_ms, local_date, midnight_ms_column

PAUSE_MS = 1_800_000


def player_sessions(log: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per player and session; a pause longer than ``pause_ms`` starts a new one.

    Events of a player in the same slice of ``pause_ms`` always share a session.  Rows are
    therefore reduced to slices first, so that only a very active player's slices, not its
    events, are put in order.  Rows without a player or time are left out.
    """
    events = (log.select("player_uid", epoch_ms(log, "time_ms").alias("ms"), "log_id")
              .where("player_uid IS NOT NULL AND ms IS NOT NULL")
              .withColumn("slice", F.floor(F.col("ms") / pause_ms)))
    slices = events.groupBy("player_uid", "slice").agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))
    in_order = Window.partitionBy("player_uid").orderBy("slice")
    before = F.lag("last_ms").over(in_order)
    begins = F.when(before.isNull() | (F.col("first_ms") - before > pause_ms), F.col("first_ms"))
    placed = (slices.withColumn("begins", begins)
              .select("player_uid", "slice", "last_ms", F.last("begins", ignorenulls=True).over(in_order).alias("start_ms")))
    return (events.select("player_uid", "slice", "log_id").distinct().join(placed, ["player_uid", "slice"])
            .groupBy("player_uid", "start_ms")
            .agg(F.max("last_ms").alias("end_ms"), F.count_distinct("log_id").alias("n_events")))


def peak_online(sessions: DataFrame, tz: str, start_ms: int, end_ms: int) -> DataFrame:
    """Per local date in [``start_ms``, ``end_ms``), the most players online in one millisecond
    and the earliest such millisecond.

    A session counts from its first to its last millisecond on every date it touches.  Comings
    and goings are summed minute by minute, and a date's minutes are then put in a row, so no
    task holds more than a minute's milliseconds or a date's minutes.
    """
    first, last = F.greatest("start_ms", F.lit(start_ms)), F.least("end_ms", F.lit(end_ms - 1))
    days = (sessions.where((F.col("end_ms") >= start_ms) & (F.col("start_ms") < end_ms))
            .select("start_ms", "end_ms", F.explode(F.sequence(local_date(first, tz), local_date(last, tz))).alias("event_date")))
    midnight, next_midnight = (midnight_ms_column(F.col("event_date"), tz, plus) for plus in (0, 1))
    comes = F.struct(F.greatest("start_ms", midnight).alias("ms"), F.lit(1).alias("change"))
    goes = F.struct((F.col("end_ms") + 1).alias("ms"), F.lit(-1).alias("change"))
    changes = (days.select("event_date", F.explode(F.when(F.col("end_ms") + 1 < next_midnight, F.array(comes, goes))
                                                   .otherwise(F.array(comes))).alias("c"))
               .groupBy("event_date", F.floor(F.col("c.ms") / 60_000).alias("minute"), F.col("c.ms").alias("ms"))
               .agg(F.sum("c.change").alias("change")))
    within = Window.partitionBy("event_date", "minute").orderBy("ms")
    minutes = (changes.withColumn("online", F.sum("change").over(within)).groupBy("event_date", "minute")
               .agg(F.max(F.struct("online", -F.col("ms"))).alias("most"), F.sum("change").alias("change")))
    earlier = Window.partitionBy("event_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    online = F.col("most.online") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = (minutes.select("event_date", F.struct(online.alias("online"), F.col("most.col2").alias("before")).alias("peak"))
             .groupBy("event_date").agg(F.max("peak").alias("peak")))
    return peaks.select("event_date", F.col("peak.online").alias("peak_players"), (-F.col("peak.before")).alias("peak_ms"))
