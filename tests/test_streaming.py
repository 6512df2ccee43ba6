"""Streaming jobs equal the batch reports and resume without loss or repeats."""

import os

from pyspark.sql import functions as F

from playlens.operators import audience, quality, timeline
from playlens.streaming import log_stream
from helpers import rows_of

LOG = ("time_ms bigint, player_uid bigint, log_id bigint, logtype bigint, server_id int, match_id bigint, "
       "ingest_ms bigint, client_ver string, detail string")
START = 1510934400000
DAY = 86_400_000


def batches():
    """Invented arrivals in three files: late rows, resent copies, NULL players."""
    b1 = [(START + 1, 1, 1, 2010, 1, None, START + 5, "v", None),
          (START + 2, 2, 2, 1, 1, None, START + 6, "v", "a"),
          (START + 2, 2, 2, 1, 1, None, START + 6, "v", "a"),
          (START + DAY + 3, None, 3, 2010, 1, None, START + DAY + 9, None, None)]
    b2 = [(START + 1, 1, 1, 2010, 1, None, START + 50, "v", None),
          (START + 4, 3, 4, 2010, 1, None, START + 2 * DAY, "v", None),
          (START + 5, None, 5, 2010, 2, None, START + 2 * DAY + 1, "v", None),
          (START + 3 * DAY, 4, 6, 7, 2, None, START + 3 * DAY + 1, "v", None)]
    b3 = [(START + 2, 2, 2, 1, 1, None, START + 4 * DAY, "v", "late copy"),
          (START + 6, 3, 7, 2010, 1, None, START + 5 * DAY, "v", None),
          (START - 1, 5, 8, 1, 1, None, START + 5 * DAY, "v", None)]
    return [b1, b2, b3]


def write_arrivals(spark, root, upto):
    for i, rows in enumerate(batches()[:upto]):
        target = os.path.join(root, f"c{i:04d}")
        if not os.path.exists(target):
            spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(target)
    return os.path.join(root, "c*", "*.parquet")


def all_rows(spark):
    return spark.createDataFrame([r for b in batches() for r in b], LOG)


def stream(spark, path):
    return log_stream.read_log_stream(spark, path, spark.createDataFrame([], LOG).schema)


WINDOW = timeline.Window.for_date("20171118", "Asia/Shanghai")


def test_daily_counts_resume(spark, scratch):
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    log_stream.streaming_daily_counts(stream(spark, write_arrivals(spark, src, 1)), WINDOW, out, ckpt)
    result = log_stream.streaming_daily_counts(stream(spark, write_arrivals(spark, src, 3)), WINDOW, out, ckpt)
    assert rows_of(result) == rows_of(audience.daily_activity(timeline.windowed_log(all_rows(spark), WINDOW)))


def test_new_users_emitted_once(spark, scratch):
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    log_stream.streaming_new_users(stream(spark, write_arrivals(spark, src, 2)), WINDOW, out, ckpt)
    result = log_stream.streaming_new_users(stream(spark, write_arrivals(spark, src, 3)), WINDOW, out, ckpt)
    assert rows_of(result) == {(1, START + 5): 1, (3, START + 2 * DAY): 1, (None, START + 2 * DAY + 1): 1}


def test_dedup_resume(spark, scratch):
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    log_stream.streaming_dedup(stream(spark, write_arrivals(spark, src, 1)), out, ckpt)
    result = log_stream.streaming_dedup(stream(spark, write_arrivals(spark, src, 3)), out, ckpt)
    assert rows_of(result) == rows_of(quality.dedup_log(all_rows(spark)))
    assert result.count() == 8


def test_replayed_batch_is_not_emitted_twice(spark, scratch):
    out = os.path.join(scratch, "out")
    write = log_stream._emit_once(out, "log_id", lambda b: quality.dedup_log(b), ranged=True)
    first, second = batches()[0], batches()[1]
    write(spark.createDataFrame(first, LOG), 0)
    write(spark.createDataFrame(first, LOG), 0)
    # A half-written attempt of batch 1 (no _SUCCESS marker) must be ignored.
    spark.createDataFrame(second, LOG).write.parquet(os.path.join(out, "batch=1", "attempt=partial", "x"))
    write(spark.createDataFrame(second, LOG), 1)
    got = log_stream.emitted_rows(spark, out, spark.createDataFrame([], LOG).schema)
    assert rows_of(got) == rows_of(quality.dedup_log(spark.createDataFrame(first + second, LOG)))


def test_compacted_keys_give_the_same_rows(spark, scratch):
    out = os.path.join(scratch, "out")
    write = log_stream._emit_once(out, "log_id", lambda b: quality.dedup_log(b), ranged=True, compact_every=2)
    parts = batches()
    for i, rows in enumerate(parts + [parts[0], parts[1]]):
        write(spark.createDataFrame(rows, LOG), i)
    assert os.path.isdir(os.path.join(out, "_keys"))
    got = log_stream.emitted_rows(spark, out, spark.createDataFrame([], LOG).schema)
    everything = [r for b in parts for r in b]
    assert rows_of(got) == rows_of(quality.dedup_log(spark.createDataFrame(everything, LOG)))
    # A fresh writer (a restarted stream) reads the compaction and skips finished batches.
    again = log_stream._emit_once(out, "log_id", lambda b: quality.dedup_log(b), ranged=True, compact_every=2)
    again(spark.createDataFrame(parts[2], LOG), 5)
    assert rows_of(log_stream.emitted_rows(spark, out, spark.createDataFrame([], LOG).schema)) == rows_of(got)
