"""Player sets and activity counts.

Distinct players are found with Spark's hash aggregate, which combines on the map side, so a
player holding a large share of the rows collapses to one row per task before the shuffle.
Unless a report says otherwise, a NULL player id is one player of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.calendar import epoch_ms, local_date
from playlens.operators.timeline import NEW_ACCOUNT_CODE

PLAYER = "player_uid"
CODE = "logtype"
TIME = "time_ms"


def distinct_players(df: DataFrame, player_col: str = PLAYER) -> DataFrame:
    """One row per distinct player id; NULL is kept as one row."""
    return df.select(player_col).distinct()


def new_users(day_rows: DataFrame, code: int = NEW_ACCOUNT_CODE, player_col: str = PLAYER,
              code_col: str = CODE) -> DataFrame:
    """Distinct players with a new-account marker among ``day_rows``."""
    return distinct_players(day_rows.where(F.col(code_col) == F.lit(code)), player_col)


def count_rows(df: DataFrame, name: str = "n_events") -> DataFrame:
    """One row holding the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def players_with_null(player: str = PLAYER):
    """Distinct players counting NULL as one player, as an aggregate expression."""
    return (F.count_distinct(F.col(player))
            + F.max(F.col(player).isNull().cast("int"))).cast("bigint")


def count_players(df: DataFrame, player_col: str = PLAYER, name: str = "n_players") -> DataFrame:
    """One row with the number of distinct players, NULL counting as one."""
    return df.agg(F.coalesce(players_with_null(player_col), F.lit(0)).cast("bigint").alias(name))


def daily_activity(windowed: DataFrame, day_col: str = "day_id", player_col: str = PLAYER) -> DataFrame:
    """Rows and distinct players (NULL as one) per day number."""
    return (windowed.groupBy(day_col)
            .agg(F.count(F.lit(1)).alias("n_events"), players_with_null(player_col).alias("n_players")))


def first_markers(log: DataFrame, code: int = NEW_ACCOUNT_CODE, player_col: str = PLAYER,
                  time_col: str = TIME, code_col: str = CODE) -> DataFrame:
    """Each non-null player's earliest new-account marker time, as ``first_ms``."""
    markers = log.where((F.col(code_col) == F.lit(code)) & F.col(time_col).isNotNull()
                        & F.col(player_col).isNotNull())
    return markers.groupBy(player_col).agg(F.min(epoch_ms(log, time_col)).alias("first_ms"))


def daily_new_users(log: DataFrame, tz: str, first_date: str, last_date: str,
                    code: int = NEW_ACCOUNT_CODE) -> DataFrame:
    """New accounts per local date, each player on the date of its first marker.

    Only dates from ``first_date`` to ``last_date`` (inclusive, ``yyyy-MM-dd``) are reported.
    """
    firsts = first_markers(log, code).select(local_date(F.col("first_ms"), tz).alias("reg_date"))
    kept = firsts.where(F.col("reg_date").between(F.lit(first_date).cast("date"),
                                                  F.lit(last_date).cast("date")))
    return kept.groupBy("reg_date").agg(F.count(F.lit(1)).alias("n_new_users"))


def new_user_retention(windowed: DataFrame, days=(1, 2, 3), code: int = NEW_ACCOUNT_CODE,
                       day_col: str = "day_id", player_col: str = PLAYER,
                       code_col: str = CODE) -> DataFrame:
    """Of the players with a marker on day 1, how many have any row on each later day.

    One pass: the rows are reduced to one row of flags per player (combined map-side), and
    the flags are summed into one row that is unpivoted to one row per day.
    """
    day = F.col(day_col)
    per_player = (windowed.where(F.col(player_col).isNotNull())
                  .groupBy(player_col)
                  .agg(F.max(((day == 1) & (F.col(code_col) == F.lit(code))).cast("int")).alias("cohort"),
                       *[F.max((day == d).cast("int")).alias(f"d{d}") for d in days]))
    totals = per_player.agg(
        F.coalesce(F.sum("cohort"), F.lit(0)).cast("bigint").alias("cohort_size"),
        *[F.coalesce(F.sum(F.col("cohort") * F.col(f"d{d}")), F.lit(0)).cast("bigint").alias(f"r{d}")
          for d in days])
    rows = F.explode(F.array(*[F.struct(F.lit(d).cast("bigint").alias("day_id"),
                                        F.col(f"r{d}").alias("n_retained")) for d in days]))
    exploded = totals.select("cohort_size", rows.alias("r"))
    return exploded.select(
        F.col("r.day_id").alias("day_id"), "cohort_size", F.col("r.n_retained").alias("n_retained"),
        F.when(F.col("cohort_size") > 0, F.col("r.n_retained") / F.col("cohort_size"))
        .cast("double").alias("retention"))


def first_event_per_player(windowed: DataFrame, day_col: str = "day_id", player_col: str = PLAYER,
                           time_col: str = TIME, id_col: str = "log_id",
                           code_col: str = CODE) -> DataFrame:
    """Each non-null player's first row by time then row id: time, code and day number.

    ``min`` over a struct is combined on the map side, so no player's rows are gathered.
    """
    first = F.min(F.struct(F.col(time_col), F.col(id_col), F.col(code_col), F.col(day_col)))
    return (windowed.where(F.col(player_col).isNotNull())
            .groupBy(player_col).agg(first.alias("f"))
            .select(player_col, F.col(f"f.{time_col}").alias("first_time_ms"),
                    F.col(f"f.{code_col}").alias("first_logtype"),
                    F.col(f"f.{day_col}").alias("first_day_id")))


def top_active_players(day_rows: DataFrame, k: int = 10, player_col: str = PLAYER) -> DataFrame:
    """Players ranked by their row count, rank = 1 + players with strictly more rows.

    Players tied at the cut are all kept.  The ranking never gathers the players: the
    counts are reduced to a histogram of count values, its ``k`` largest values are taken by
    Spark's distributed top-k, and the ranks of those at most ``k`` values are broadcast
    back to the per-player counts.
    """
    counts = (day_rows.where(F.col(player_col).isNotNull())
              .groupBy(player_col).agg(F.count(F.lit(1)).alias("n_events")))
    histogram = counts.groupBy("n_events").agg(F.count(F.lit(1)).alias("n_with"))
    top_values = histogram.orderBy(F.col("n_events").desc()).limit(k)
    above = Window.orderBy(F.col("n_events").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (top_values.select("n_events",
                                (F.coalesce(F.sum("n_with").over(above), F.lit(0)) + 1)
                                .cast("int").alias("rank"))
              .where(F.col("rank") <= k))
    return (counts.join(F.broadcast(ranked), "n_events")
            .select("rank", player_col, "n_events"))


def event_type_counts(windowed: DataFrame, log_types: DataFrame, day_col: str = "day_id",
                      player_col: str = PLAYER, code_col: str = CODE) -> DataFrame:
    """Rows and distinct players per (day, code), named from the code dictionary.

    The dictionary is joined after the aggregate, to at most days x codes rows.
    """
    counts = (windowed.groupBy(day_col, code_col)
              .agg(F.count(F.lit(1)).alias("n_events"), players_with_null(player_col).alias("n_players")))
    names = log_types.select(F.col("logtype").alias(code_col), "type_name", "category")
    return (counts.join(names, on=code_col, how="left")
            .select(day_col, code_col, "n_events", "n_players", "type_name", "category"))


def orphan_log_players(log: DataFrame, players: DataFrame, player_col: str = PLAYER,
                       time_col: str = TIME) -> DataFrame:
    """Players of the log missing from the registry, with their row count and first time.

    The log is first reduced to one row per player; the anti join then shuffles only those
    rows and the registry's ids, both on the player id.
    """
    per_player = (log.where(F.col(player_col).isNotNull())
                  .groupBy(player_col)
                  .agg(F.count(F.lit(1)).alias("n_events"), F.min(time_col).alias("first_time_ms")))
    registry = players.select(F.col("player_uid").alias(player_col)).where(F.col(player_col).isNotNull())
    return per_player.join(registry, on=player_col, how="left_anti")


def registration_audit(log: DataFrame, players: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Players whose first new-account marker and registration disagree, with the issue.

    A registration without a marker counts only in ``[start_ms, end_ms)``, the span of the log.
    Both sides have one row per player when they are joined.
    """
    markers = first_markers(log).select("player_uid", F.col("first_ms").alias("first_marker_ms")).where("first_marker_ms IS NOT NULL")
    registry = players.select("player_uid", "register_ms", F.lit(True).alias("registered"))
    register, marker = F.col("register_ms"), F.col("first_marker_ms")
    issue = (F.when(marker.isNull(), F.when((register >= start_ms) & (register < end_ms), "no_marker"))
             .when(F.col("registered").isNull(), "not_in_registry")
             .when(register.isNull(), "no_register_time")
             .when(register != marker, "time_differs"))
    return (registry.join(markers, "player_uid", "full")
            .select("player_uid", issue.alias("issue"), "register_ms", "first_marker_ms").where("issue IS NOT NULL"))


def normalised_channel(channel):
    """Install channel without surrounding white space, lower-cased; 'unknown' when empty."""
    cleaned = F.lower(F.regexp_replace(channel, r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)


def players_by_channel(players: DataFrame, tz: str, start_ms: int, end_ms: int) -> DataFrame:
    """Registrations per local date and normalised channel, over ``[start_ms, end_ms)``."""
    reg = F.col("register_ms")
    kept = players.where(reg.isNotNull() & (reg >= F.lit(start_ms)) & (reg < F.lit(end_ms)))
    return (kept.select(local_date(reg, tz).alias("reg_date"),
                        normalised_channel(F.col("channel")).alias("channel"))
            .groupBy("reg_date", "channel").agg(F.count(F.lit(1)).alias("n_players")))
