"""Streaming forms of the daily counts, the new-user feed and deduplication.

The log arrives as Parquet files in arrival order.  Every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off:

* Daily counts: the events per day are Spark's streaming aggregate (combined map-side, state
  in the state store), and each batch writes the small per-day result.  Distinct players
  are kept as the set of (day, player) pairs seen so far, appended once each by the
  emit-once writer below; each batch is first reduced to its distinct pairs on the map side,
  so a player holding a third of the stream never lands whole in one task.  Late rows,
  however late, update their day.
* New users and deduplication emit rows once.  Each micro-batch is reduced to its first
  arrival per key, keys already emitted by earlier batches are removed with an anti join
  against the output table, and the rest is written below a folder named by the batch id.
  For deduplication the lookup is bounded by the batch's own range of ``log_id``: row ids
  rise with first arrival and each batch is written sorted by id, so the range prunes the
  output's row groups to the recent ones plus those of late copies.

Output is never overwritten.  Each write goes to a new attempt folder
``batch=<id>/attempt=<uuid>`` and counts once it has its ``_SUCCESS`` marker.  A batch that
Spark replays after a failure is skipped when an earlier attempt completed (the replay
reads the same input and the same earlier batches, so it would write the same rows), and
readers take one completed attempt per batch.  A running writer lists the completed
attempts once and then records its own, so the driver does not list the output per batch,
and every ``COMPACT_EVERY`` batches it writes the keys emitted so far as one sorted table
(``_keys/upto=<id>``), so that a batch's lookup reads that table and the batches after it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens import fs
from playlens.operators import timeline
from playlens.operators.quality import DEDUP_ORDER, dedup_log
from playlens.sources.tables import GAME_LOG_COLUMNS, bind_log

BATCH_PREFIX = "batch="
ATTEMPT_PREFIX = "attempt="
KEYS_DIR = "_keys"
KEYS_PREFIX = "upto="
# Emitted keys are compacted into one sorted table every this many batches.
COMPACT_EVERY = 50


#: Trigger of a stream that stops once it has read what is there; ``{"processingTime": "1 minute"}``
#: keeps it running.
UNTIL_DONE = {"availableNow": True}


def read_log_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or glob) oldest first."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(path))
    return bind_log(stream)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _completed_attempts(spark: SparkSession, out_path: str, prefix: str = BATCH_PREFIX) -> dict[int, str]:
    """Batch id -> path of its first completed attempt."""
    done = {}
    for b in fs.child_dirs(spark, out_path):
        if not b.startswith(prefix):
            continue
        batch_path = os.path.join(out_path, b)
        for a in fs.child_dirs(spark, batch_path):
            path = os.path.join(batch_path, a)
            if a.startswith(ATTEMPT_PREFIX) and fs.exists(spark, os.path.join(path, "_SUCCESS")):
                done.setdefault(int(b[len(prefix):]), path)
                break
    return done


def _new_attempt(out_path: str, batch_id: int, prefix: str = BATCH_PREFIX) -> str:
    return os.path.join(out_path, f"{prefix}{batch_id}", f"{ATTEMPT_PREFIX}{uuid.uuid4().hex}")


class _Attempts:
    """The completed attempts of one output folder, listed once per run and then kept up to
    date by the writer itself, so a long-running stream does not list its output per batch."""

    def __init__(self, out_path: str, prefix: str = BATCH_PREFIX):
        self.out_path = out_path
        self.prefix = prefix
        self.done: dict[int, str] | None = None

    def completed(self, spark: SparkSession) -> dict[int, str]:
        if self.done is None:
            self.done = _completed_attempts(spark, self.out_path, self.prefix)
        return self.done

    def record(self, spark: SparkSession, batch_id: int, path: str) -> None:
        if fs.exists(spark, os.path.join(path, "_SUCCESS")):
            self.completed(spark)[batch_id] = path


def _write_each_batch(path: str):
    """A foreachBatch writer that keeps every batch's complete result in its own attempt."""
    attempts = _Attempts(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in attempts.completed(spark):
            return
        target = _new_attempt(path, batch_id)
        batch.write.mode("errorifexists").parquet(target)
        attempts.record(spark, batch_id, target)
    return write


def _latest_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The result of the last batch; no rows if no data has arrived yet."""
    done = _completed_attempts(spark, path)
    return spark.read.parquet(done[max(done)]) if done else spark.createDataFrame([], schema)


def _day_rows(stream: DataFrame, window: timeline.Window) -> DataFrame:
    return timeline.windowed_log(stream, window).select(
        "day_id", F.col("player_uid").isNull().alias("null_player"),
        F.coalesce(F.col("player_uid"), F.lit(0)).alias("player_key"))


PAIR_KEYS = ["day_id", "null_player", "player_key"]


def start_daily_counts(stream: DataFrame, window: timeline.Window, out_path: str,
                       checkpoint_path: str, trigger: dict = UNTIL_DONE) -> list[StreamingQuery]:
    """Start the two queries of the running per-day counts."""
    rows = _day_rows(stream, window)
    events = rows.groupBy("day_id").agg(F.count(F.lit(1)).alias("n_events"))
    started = [events.writeStream.outputMode("complete")
               .option("checkpointLocation", os.path.join(checkpoint_path, "events"))
               .foreachBatch(_write_each_batch(os.path.join(out_path, "events")))
               .trigger(**trigger).start()]
    started.append(rows.writeStream.option("checkpointLocation", os.path.join(checkpoint_path, "players"))
                   .foreachBatch(_emit_once(os.path.join(out_path, "players"), PAIR_KEYS,
                                            lambda batch: batch.select(*PAIR_KEYS).distinct()))
                   .trigger(**trigger).start())
    return started


def daily_counts_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest events per day, and the number of distinct (day, player) pairs per day."""
    events = _latest_result(spark, os.path.join(out_path, "events"), "day_id BIGINT, n_events BIGINT")
    pairs = emitted_rows(spark, os.path.join(out_path, "players"), "day_id BIGINT, null_player BOOLEAN, player_key BIGINT")
    players = pairs.groupBy("day_id").agg(F.count(F.lit(1)).alias("n_players"))
    return (events.join(players, "day_id", "full")
            .select(F.col("day_id").cast("bigint"), F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
                    F.coalesce("n_players", F.lit(0)).cast("bigint").alias("n_players")))


def streaming_daily_counts(stream: DataFrame, window: timeline.Window, out_path: str,
                           checkpoint_path: str) -> DataFrame:
    """Run the per-day counts over all available input and return the current result."""
    for query in start_daily_counts(stream, window, out_path, checkpoint_path):
        _run(query)
    return daily_counts_result(stream.sparkSession, out_path)


def _key_sources(done: dict[int, str], compacted: dict[int, str], batch_id: int) -> list[str]:
    """Paths holding every key emitted before ``batch_id``: the latest compaction below it and
    the batches written after that compaction."""
    upto = max((c for c in compacted if c < batch_id), default=None)
    paths = [compacted[upto]] if upto is not None else []
    return paths + [path for b, path in sorted(done.items()) if (upto is None or b > upto) and b < batch_id]


def _emit_once(out_path: str, keys, reduce_batch, ranged: bool = False, compact_every: int = COMPACT_EVERY):
    """A foreachBatch writer that appends rows whose ``keys`` no earlier batch emitted.

    ``keys`` is one column name or a list of them; NULL keys match each other.  With
    ``ranged`` (one key) the emitted keys are read only within the batch's key range, and
    each batch is written sorted by key so that the range prunes row groups.  Every
    ``compact_every`` batches the keys emitted so far are written as one sorted table, so
    that lookups read that table and the few batches after it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    attempts = _Attempts(out_path)
    key_tables = _Attempts(os.path.join(out_path, KEYS_DIR), KEYS_PREFIX)

    def emitted_keys(spark, done, compacted, batch_id):
        paths = _key_sources(done, compacted, batch_id)
        return spark.read.parquet(*paths).select(*keys) if paths else None

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = attempts.completed(spark)
        if batch_id in done:
            return
        compacted = key_tables.completed(spark)
        fresh = reduce_batch(batch)
        seen = emitted_keys(spark, done, compacted, batch_id)
        if seen is not None:
            if ranged:
                # The reduction keeps the batch's set of keys, so the raw rows give the range.
                lo, hi = batch.agg(F.min(keys[0]), F.max(keys[0])).collect()[0]
                seen = seen.where(F.col(keys[0]).between(lo, hi)) if lo is not None else seen.limit(0)
            cond = [fresh[k].eqNullSafe(seen[k]) for k in keys]
            fresh = fresh.join(seen, cond, "left_anti")
        if ranged:
            fresh = fresh.sortWithinPartitions(*keys)
        target = _new_attempt(out_path, batch_id)
        fresh.write.mode("errorifexists").parquet(target)
        attempts.record(spark, batch_id, target)
        if compact_every and (batch_id + 1) % compact_every == 0:
            everything = emitted_keys(spark, done, compacted, batch_id + 1)
            table = _new_attempt(os.path.join(out_path, KEYS_DIR), batch_id, KEYS_PREFIX)
            (everything.repartitionByRange(*keys).sortWithinPartitions(*keys)
             .write.mode("errorifexists").parquet(table))
            key_tables.record(spark, batch_id, table)
    return write


def emitted_rows(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """All rows written so far by an emit-once stream, one completed attempt per batch."""
    done = [path for _, path in sorted(_completed_attempts(spark, out_path).items())]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


def start_new_users(stream: DataFrame, window: timeline.Window, out_path: str, checkpoint_path: str,
                    code: int = timeline.NEW_ACCOUNT_CODE, trigger: dict = UNTIL_DONE) -> StreamingQuery:
    """Emit each player with a new-account marker on day 1 once, with its first arrival time."""
    markers = timeline.event_code_filter(stream, window, codes=(code,)).select("player_uid", "ingest_ms")

    def first_arrival(batch: DataFrame) -> DataFrame:
        return batch.groupBy("player_uid").agg(F.min("ingest_ms").alias("first_seen_ingest_ms"))

    return (markers.writeStream.option("checkpointLocation", checkpoint_path)
            .foreachBatch(_emit_once(out_path, "player_uid", first_arrival))
            .trigger(**trigger).start())


NEW_USER_SCHEMA = "player_uid BIGINT, first_seen_ingest_ms BIGINT"


def streaming_new_users(stream: DataFrame, window: timeline.Window, out_path: str,
                        checkpoint_path: str) -> DataFrame:
    _run(start_new_users(stream, window, out_path, checkpoint_path))
    return emitted_rows(stream.sparkSession, out_path, NEW_USER_SCHEMA)


def start_dedup(stream: DataFrame, out_path: str, checkpoint_path: str, trigger: dict = UNTIL_DONE) -> StreamingQuery:
    """Pass each ``log_id`` on once, as its first arrival."""
    return (stream.writeStream.option("checkpointLocation", checkpoint_path)
            .foreachBatch(_emit_once(out_path, "log_id", lambda batch: dedup_log(batch, "log_id", DEDUP_ORDER),
                                     ranged=True))
            .trigger(**trigger).start())


def streaming_dedup(stream: DataFrame, out_path: str, checkpoint_path: str) -> DataFrame:
    _run(start_dedup(stream, out_path, checkpoint_path))
    schema = stream.select(*GAME_LOG_COLUMNS).schema
    return emitted_rows(stream.sparkSession, out_path, schema).select(*GAME_LOG_COLUMNS)
