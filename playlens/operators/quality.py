"""Cleaning the raw log: repeated rows, unusable rows and late arrivals.

The collector sometimes writes an event twice under the same ``log_id``: exact copies, or a
resend that differs only in a later ``ingest_ms``.  Deduplication keeps, per ``log_id``, the
first arrival.  It is a ``min`` over a struct led by the arrival time, which Spark combines
on the map side, so a ``log_id`` with very many copies never gathers them in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.calendar import DAY_MS, epoch_ms, local_date, time_literal
from playlens.operators.quantiles import exact_quantile
from playlens.session import stored
from playlens.sources.layout import prune_dates

# Tie order among copies of one log_id: first arrival, then the stored fields, NULL first.
DEDUP_ORDER = ["ingest_ms", "time_ms", "player_uid", "logtype", "server_id", "match_id",
               "client_ver", "detail"]
# Lateness thresholds of the report: over an hour, over a day.
HOUR_MS = 3_600_000


def dedup_log(log: DataFrame, key: str = "log_id", order=DEDUP_ORDER) -> DataFrame:
    """One row per ``key``: the least by ``order`` (NULL first); columns keep their order."""
    order = [c for c in order if c in log.columns and c != key]
    rest = [c for c in log.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + rest]))
    reduced = log.groupBy(key).agg(first.alias("_first"))
    return reduced.select(*[(F.col(key) if c == key else F.col(f"_first.{c}")).alias(c)
                            for c in log.columns])


def quarantine_reason(time_col: str = "time_ms", player_col: str = "player_uid",
                      code_col: str = "logtype", ingest_col: str = "ingest_ms"):
    """The first failed check of a row, or NULL when it passes."""
    t = F.col(time_col)
    return (F.when(t.isNull(), F.lit("null_time"))
            .when(F.col(player_col).isNull(), F.lit("null_player"))
            .when(F.col(code_col).isNull(), F.lit("null_code"))
            .when(t > F.col(ingest_col), F.lit("after_arrival")))


def with_quarantine_reason(log: DataFrame) -> DataFrame:
    return log.withColumn("reason", quarantine_reason())


def split_quarantine(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reason), as lazy frames."""
    tagged = with_quarantine_reason(log)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean, tagged.where(F.col("reason").isNotNull())


def write_quarantine(log: DataFrame, out_path: str) -> tuple[str, str]:
    """Write clean rows (the log's columns) and quarantined rows (and their reason) as two tables.

    Both tables exist even if one has no rows.  Returns the paths of the clean table and of the
    quarantine table.
    """
    paths = os.path.join(out_path, "clean"), os.path.join(out_path, "quarantine")
    for rows, path in zip(split_quarantine(log), paths):
        rows.write.mode("errorifexists").parquet(path)
    return paths


def read_quarantine_tables(spark, clean_path: str, quarantine_path: str, columns: list[str]):
    """Read back the two tables written by ``write_quarantine`` with the log's columns."""
    clean = spark.read.parquet(clean_path).select(*columns)
    quarantined = spark.read.parquet(quarantine_path).select(*columns, "reason")
    return clean, quarantined


def late_arrival_report(log: DataFrame, tz: str, start_ms: int, end_ms: int,
                        quantile: float = 0.99) -> DataFrame:
    """Arrival lag per local event date over ``[start_ms, end_ms)``.

    Each ``log_id`` counts once, at its first arrival.  The high percentile is exact: the
    smallest lag with at least ``quantile`` of the date's events at or below it.
    """
    t = F.col("time_ms")
    log = prune_dates(log, start_ms, end_ms)
    rows = log.where(t.isNotNull() & (t >= time_literal(log, "time_ms", start_ms))
                     & (t < time_literal(log, "time_ms", end_ms)))
    first = (rows.groupBy("log_id")
             .agg(F.min(F.struct(epoch_ms(log, "ingest_ms").alias("ingest_ms"),
                                 epoch_ms(log, "time_ms").alias("time_ms"))).alias("f"))
             .select(F.col("f.ingest_ms").alias("ingest_ms"), F.col("f.time_ms").alias("time_ms")))
    # Stored, as both the counts and the percentile read the lags.
    lagged = stored(first.select(local_date(F.col("time_ms"), tz).alias("event_date"),
                                 (F.col("ingest_ms") - F.col("time_ms")).alias("lag")), "arrival-lags")
    summary = lagged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("lag") > HOUR_MS, True)).alias("n_late_1h"),
        F.count(F.when(F.col("lag") > DAY_MS, True)).alias("n_late_1d"),
        F.max("lag").alias("max_lag_ms"))
    p99 = exact_quantile(lagged, ["event_date"], "lag", quantile, name="p99_lag_ms")
    return (summary.join(p99, "event_date", "left")
            .select("event_date", F.col("n_events").cast("bigint"), F.col("n_late_1h").cast("bigint"),
                    F.col("n_late_1d").cast("bigint"), "max_lag_ms", "p99_lag_ms"))
