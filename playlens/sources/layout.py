"""A date-partitioned layout of the event log, so that daily jobs read only their days.

Events arrive out of order, so Parquet statistics on ``time_ms`` prune little in a log
written in arrival order.  ``write_log_by_date`` lays the log out in folders by the local
date of ``time_ms`` (``playlens_log_date=YYYY-MM-DD``; rows without a time go to Spark's default
partition) and sorts each file by time, so that:

* a window filter adds a predicate on ``playlens_log_date`` and Spark skips every other folder;
* inside a folder, row-group statistics on ``time_ms`` are tight, so the time range prunes
  row groups too.

The rows are range-partitioned on (date, time) before writing: late arrivals would otherwise
make every input task write a small file for each date it holds.  With the range shuffle
each output task covers one contiguous stretch of time, so files are of even size and a date
holding a third of the log is split over many files.  ``prune_dates`` is the read side: it adds the date predicate when the column
is present and drops the column, so results are the same as on the flat log.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.calendar import DAY_MS, local_date

#: Reserved for this layout, so that a log's own date columns are never taken for it.
DATE_COL = "playlens_log_date"
_EPOCH = date(1970, 1, 1)


def write_log_by_date(log: DataFrame, path: str, tz: str, time_col: str = "time_ms",
                      date_col: str = DATE_COL, num_files: int | None = None) -> str:
    """Write ``log`` partitioned by the local date of its time column; returns ``path``.

    ``num_files`` sets the number of time ranges (default: the session's shuffle partitions).
    """
    dated = log.withColumn(date_col, local_date(F.col(time_col), tz))
    keys = [F.col(date_col), F.col(time_col)]
    ranged = dated.repartitionByRange(num_files, *keys) if num_files else dated.repartitionByRange(*keys)
    (ranged.sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy(date_col).parquet(path))
    return path


def prune_dates(df: DataFrame, lo_ms: int, hi_ms: int, date_col: str = DATE_COL) -> DataFrame:
    """Keep the date folders that can hold times in ``[lo_ms, hi_ms]``, then drop the date column.

    One day of margin on each side covers any zone the layout was written in.  Without the
    column the frame is returned unchanged.
    """
    if date_col not in df.columns:
        return df
    first = _EPOCH + timedelta(days=lo_ms // DAY_MS - 1)
    last = _EPOCH + timedelta(days=hi_ms // DAY_MS + 1)
    return df.where(F.col(date_col).between(F.lit(first), F.lit(last))).drop(date_col)


def without_layout(df: DataFrame, date_col: str = DATE_COL) -> DataFrame:
    """The log's own columns, for jobs that read every row."""
    return df.drop(date_col) if date_col in df.columns else df
