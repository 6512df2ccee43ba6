"""The analysis window, day numbers and day slices.

The window runs from local midnight of the start date to local midnight ``days`` calendar
days later.  By default both ends are included, so an event exactly at the end belongs to
the window (with day number ``days + 1``); the half-open form excludes the end so that
consecutive windows never share a row.

Day numbers come in two rules: fixed 24-hour buckets from the start (``day_index``) and
local calendar days (``calendar_day_index``).  They agree unless a clock change falls inside
the window.

Every filter compares the stored time column with literals, so it reaches the Parquet scan
as a pushed range predicate and prunes row groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.calendar import DAY_MS, epoch_ms, local_date, parse_start_date, time_literal, window_bounds
from playlens.sources.layout import prune_dates

# Event code written when an account is created.
NEW_ACCOUNT_CODE = 2010


@dataclass(frozen=True)
class Window:
    """An analysis window in epoch milliseconds."""

    start_ms: int
    next_day_ms: int
    end_ms: int
    start_date: date
    tz: str = "UTC"
    include_end: bool = True

    @classmethod
    def for_date(cls, start_date: str | date, tz: str = "UTC", days: int = 3,
                 include_end: bool = True) -> "Window":
        start, next_day, end = window_bounds(start_date, tz, days)
        return cls(start, next_day, end, parse_start_date(start_date), tz, include_end)

    def contains(self, df: DataFrame, time_col: str) -> Column:
        """Rows of ``df`` inside the window, as literal bounds on the stored time column."""
        t = F.col(time_col)
        end = time_literal(df, time_col, self.end_ms)
        upper = (t <= end) if self.include_end else (t < end)
        return (t >= time_literal(df, time_col, self.start_ms)) & upper

    def bucket_range(self, df: DataFrame, time_col: str, day: int) -> Column:
        """Rows of 24-hour bucket ``day`` (1-based), as a literal range on the time column."""
        lo = self.start_ms + (day - 1) * DAY_MS
        t = F.col(time_col)
        return (t >= time_literal(df, time_col, lo)) & (t < time_literal(df, time_col, lo + DAY_MS))


def window_filter(df: DataFrame, window: Window, time_col: str = "time_ms") -> DataFrame:
    """Rows inside the window; NULL times never match.

    On a date-partitioned log only the window's date folders are read.
    """
    pruned = prune_dates(df, window.start_ms, window.end_ms)
    return pruned.where(window.contains(pruned, time_col))


def day_number(t: Column, start_ms: int) -> Column:
    """1-based 24-hour bucket of ``t`` counted from ``start_ms``."""
    return (F.floor((t - F.lit(start_ms)) / F.lit(DAY_MS)) + F.lit(1)).cast("bigint")


def with_day_index(df: DataFrame, window: Window, time_col: str = "time_ms",
                   name: str = "day_id") -> DataFrame:
    """Prepend the 24-hour day number; all other columns follow unchanged."""
    return df.select(day_number(epoch_ms(df, time_col), window.start_ms).alias(name), *df.columns)


def windowed_log(df: DataFrame, window: Window, time_col: str = "time_ms") -> DataFrame:
    """The window's rows with their day number first."""
    return with_day_index(window_filter(df, window, time_col), window, time_col)


def day_slice(df: DataFrame, window: Window, day: int = 1, time_col: str = "time_ms") -> DataFrame:
    """Rows of one 24-hour day of the window, day number first.

    The day is selected by a literal range on the stored time column rather than on the
    computed day number, so the scan reads only that day's row groups.
    """
    lo = window.start_ms + (day - 1) * DAY_MS
    pruned = prune_dates(df, lo, lo + DAY_MS)
    sliced = pruned.where(window.contains(pruned, time_col) & window.bucket_range(pruned, time_col, day))
    return with_day_index(sliced, window, time_col)


def event_code_filter(df: DataFrame, window: Window, codes=(NEW_ACCOUNT_CODE,), day: int = 1,
                      time_col: str = "time_ms", code_col: str = "logtype") -> DataFrame:
    """Rows of the given codes on one day; NULL codes never match."""
    sliced = day_slice(df, window, day, time_col)
    return sliced.where(F.col(code_col).isin(list(codes)))


def event_projection(df: DataFrame, columns=("player_uid", "time_ms", "logtype")) -> DataFrame:
    """Narrow rows to the named columns."""
    return df.select(*columns)


def calendar_day_index(df: DataFrame, window: Window, time_col: str = "time_ms",
                       name: str = "day_id", bucket_name: str | None = "bucket_id") -> DataFrame:
    """Number rows by local calendar day in the window's zone (1 on the start date).

    With ``bucket_name`` the 24-hour bucket number is added beside it for comparison.
    """
    t = epoch_ms(df, time_col)
    cal = (F.datediff(local_date(t, window.tz), F.lit(window.start_date)) + F.lit(1)).cast("bigint")
    cols = [cal.alias(name)]
    if bucket_name:
        cols.append(day_number(t, window.start_ms).alias(bucket_name))
    return df.select(*df.columns, *cols)
