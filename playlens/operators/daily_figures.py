"""Daily figures that are kept up to date batch by batch, without reading earlier rows again.

The state is a set of Parquet tables to which every batch appends what it brought:

* ``arrivals``: the events that no earlier batch had, one row per ``log_id``;
* ``players``: the (event date, player) pairs that were new;
* ``markers``: players whose earliest new-account marker is new or moved to an earlier time;
* ``figures``: the figures of all dates after the batch.

``figures`` is written last and completes the batch.  Every row carries its batch and the attempt
that wrote it, and only rows of completed attempts are read, so a run that stops half-way leaves
nothing that counts and the next one does the batch again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import fs
from playlens.functions.calendar import local_date
from playlens.operators.timeline import NEW_ACCOUNT_CODE

SCHEMAS = {
    "arrivals": "log_id bigint, time_ms bigint, player_uid bigint, logtype bigint, event_date date",
    "players": "event_date date, player_uid bigint",
    "markers": "player_uid bigint, first_ms bigint, known_ms bigint",
    "figures": "event_date date, n_events bigint, n_players bigint, n_new_users bigint, n_batches bigint",
}
_WRITTEN = ", batch string, attempt string, place int"
FIGURES = ("n_events", "n_players", "n_new_users", "n_batches")


class _State:
    """The state tables below a folder, as the completed batches left them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        done = self._rows("figures").select("place", "batch", "attempt").distinct().orderBy("place").collect()
        self.attempts = {batch: attempt for _, batch, attempt in done}

    def _rows(self, table: str) -> DataFrame:
        path, schema = f"{self.path}/{table}", SCHEMAS[table] + _WRITTEN
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, table: str, attempts: list[str] | None = None) -> DataFrame:
        """Rows of ``table`` from all completed batches, or from the given attempts."""
        attempts = list(self.attempts.values()) if attempts is None else attempts
        return self._rows(table).where(F.col("attempt").isin(attempts)).drop("batch", "attempt", "place")

    def figures(self) -> DataFrame:
        """Every batch stores the figures of all dates, so the last one has them."""
        return self.read("figures", list(self.attempts.values())[-1:])

    def append(self, table: str, rows: DataFrame, batch: str, attempt: str) -> DataFrame:
        """Add ``rows`` and read them back."""
        (rows.select(*[c.split()[0] for c in SCHEMAS[table].split(", ")], F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                     F.lit(len(self.attempts)).alias("place"))
         .write.mode("append").parquet(f"{self.path}/{table}"))
        return self.read(table, [attempt])


def _new_events(batch: DataFrame, known: DataFrame, tz: str) -> DataFrame:
    """The first arrival of every ``log_id`` of ``batch`` that is not ``known``."""
    first = F.min(F.struct("ingest_ms", "time_ms", "player_uid", "logtype"))
    events = batch.groupBy("log_id").agg(first.alias("e")).select("log_id", "e.time_ms", "e.player_uid", "e.logtype")
    # Ids mostly rise with arrival, so the batch's range of ids leaves most earlier files unread.
    low, high = batch.agg(F.min("log_id"), F.max("log_id")).first()
    known = known.where(F.col("log_id").between(low, high)).select("log_id")
    return events.join(known, "log_id", "left_anti").withColumn("event_date", local_date(F.col("time_ms"), tz))


def _new_players(events: DataFrame, known: DataFrame) -> DataFrame:
    """(date, player) pairs of ``events`` that are not ``known``; NULL is one player."""
    pairs = events.where("event_date IS NOT NULL").select("event_date", "player_uid").distinct().alias("new")
    same = (F.col("new.event_date") == F.col("old.event_date")) & F.col("new.player_uid").eqNullSafe(F.col("old.player_uid"))
    return pairs.join(known.alias("old"), same, "left_anti")


def _earlier_markers(events: DataFrame, known: DataFrame) -> DataFrame:
    """Players whose first marker among ``events`` comes before the ``known`` one, if any."""
    markers = events.where((F.col("logtype") == NEW_ACCOUNT_CODE) & F.col("player_uid").isNotNull() & F.col("time_ms").isNotNull())
    first = markers.groupBy("player_uid").agg(F.min("time_ms").alias("first_ms"))
    before = known.groupBy("player_uid").agg(F.min("first_ms").alias("known_ms"))
    return first.join(before, "player_uid", "left").where("known_ms IS NULL OR first_ms < known_ms")


def add_batch(batch: DataFrame, state_path: str, name: str, tz: str) -> bool:
    """Bring the figures below ``state_path`` up to date with the log rows of one ``batch``.

    Batches are given in order of arrival.  A batch whose ``name`` was completed before is passed
    over (False).  Events without a time are kept under no date, as later copies of them are copies.
    """
    spark = batch.sparkSession
    state = _State(spark, state_path)
    if name in state.attempts:
        return False
    attempt = uuid.uuid4().hex
    arrived = state.append("arrivals", _new_events(batch, state.read("arrivals"), tz), name, attempt)
    players = state.append("players", _new_players(arrived, state.read("players")), name, attempt)
    markers = state.append("markers", _earlier_markers(arrived, state.read("markers")), name, attempt)

    def change(rows: DataFrame, date, **figures) -> DataFrame:
        return rows.select(date.alias("event_date"), *[figures.get(f, F.lit(0)).cast("bigint").alias(f) for f in FIGURES])

    one = F.lit(1)
    per_date = arrived.groupBy("event_date").agg(F.count(one).alias("n"))
    changes = (state.figures().union(change(per_date, F.col("event_date"), n_events=F.col("n"), n_batches=one))
               .union(change(players, F.col("event_date"), n_players=one))
               .union(change(markers, local_date(F.col("first_ms"), tz), n_new_users=one))
               .union(change(markers.where("known_ms IS NOT NULL"), local_date(F.col("known_ms"), tz), n_new_users=-one)))
    figures = changes.groupBy("event_date").agg(*[F.sum(f).alias(f) for f in FIGURES])
    state.append("figures", figures, name, attempt)
    return True


def read_figures(spark: SparkSession, state_path: str) -> DataFrame:
    """The figures of every event date after the last completed batch."""
    return _State(spark, state_path).figures().where("event_date IS NOT NULL")
