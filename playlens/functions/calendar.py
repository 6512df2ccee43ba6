"""Start dates, local midnights and local calendar dates.

A start date is written ``yyyyMMdd`` and must be a real Gregorian date: eight ASCII digits,
a year from 0001 to 9999, no rollover (``20171332`` and ``20170229`` are rejected), no
trimming.  Window bounds are
local midnights in a named time zone, so a window spanning a daylight-saving change is 71
or 73 hours long.

Two forms are offered: Python values, computed once on the driver so that they reach the
Parquet scan as literal range predicates, and column expressions, for tables of requested
dates.  Both follow the same rules.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Length of a day bucket, and the start-date format.
DAY_MS = 86_400_000
DATE_PATTERN = "yyyyMMdd"
_ASCII_DATE = re.compile(r"[0-9]{8}")


class StartDateError(ValueError):
    """A start date that is not a real ``yyyyMMdd`` date."""


def parse_start_date(text: str | date) -> date:
    """Parse a ``yyyyMMdd`` start date strictly."""
    if isinstance(text, date):
        return text
    if not isinstance(text, str) or not _ASCII_DATE.fullmatch(text):
        raise StartDateError(f"start date {text!r} is not eight ASCII digits")
    try:
        return datetime.strptime(text, "%Y%m%d").date()
    except ValueError as exc:
        raise StartDateError(f"start date {text!r} is not a real date") from exc


def local_midnight_ms(day: date, tz: str) -> int:
    """Epoch milliseconds of local midnight starting ``day`` in zone ``tz``."""
    return int(datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp() * 1000)


def window_bounds(start_date: str | date, tz: str = "UTC", days: int = 3) -> tuple[int, int, int]:
    """(start, start of the next day, end) in epoch ms; end is local midnight ``days`` later."""
    day = parse_start_date(start_date)
    return (local_midnight_ms(day, tz),
            local_midnight_ms(day + timedelta(days=1), tz),
            local_midnight_ms(day + timedelta(days=days), tz))


# Column forms -----------------------------------------------------------------------------

def is_valid_start_date(text: Column) -> Column:
    """True when ``text`` is eight ASCII digits forming a real date, false otherwise."""
    parsed = F.try_to_date(text, DATE_PATTERN)
    ok = (text.rlike("^[0-9]{8}$") & ~text.startswith("0000") & parsed.isNotNull()
          & (F.date_format(parsed, DATE_PATTERN) == text))
    return F.coalesce(ok, F.lit(False))


def start_date_column(text: Column) -> Column:
    """The date of a valid ``yyyyMMdd`` text, NULL otherwise."""
    return F.when(is_valid_start_date(text), F.try_to_date(text, DATE_PATTERN))


def midnight_ms_column(day: Column, tz: str, plus_days: int = 0) -> Column:
    """Epoch ms of local midnight of ``day + plus_days`` in zone ``tz``; NULL for NULL days."""
    d = F.date_add(day, plus_days) if plus_days else day
    stamp = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                             F.lit(0), F.lit(0), F.lit(0), F.lit(tz))
    return F.when(day.isNotNull(), F.unix_millis(stamp))


def local_epoch_ms(ms: Column, tz: str) -> Column:
    """Wall-clock milliseconds in zone ``tz`` for an instant in epoch ms."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


def local_date(ms: Column, tz: str) -> Column:
    """Local calendar date in zone ``tz`` of an epoch-ms instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(local_epoch_ms(ms, tz) / F.lit(DAY_MS)).cast("int"))


# Event-time columns ---------------------------------------------------------------------
#
# Event time may be stored as epoch milliseconds (any integer type), as TIMESTAMP (an
# instant) or as TIMESTAMP_NTZ, read as UTC wall-clock time.  Filters compare the stored
# column with literals of its own type, so they still reach the scan; arithmetic such as day
# numbers goes through ``epoch_ms``.

def _session_zone(df) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def epoch_ms(df, col: str) -> Column:
    """The event time of column ``col`` of ``df`` in epoch milliseconds."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(F.col(col))
    if isinstance(dtype, T.TimestampNTZType):
        local = F.convert_timezone(F.lit("UTC"), F.lit(_session_zone(df)), F.col(col))
        return F.unix_millis(local.cast("timestamp"))
    return F.col(col).cast("bigint")


def time_literal(df, col: str, ms: int) -> Column:
    """The instant ``ms`` as a literal of the type of column ``col``."""
    dtype = df.schema[col].dataType
    instant = F.timestamp_millis(F.lit(int(ms)))
    if isinstance(dtype, T.TimestampType):
        return instant
    if isinstance(dtype, T.TimestampNTZType):
        return F.convert_timezone(F.lit(_session_zone(df)), F.lit("UTC"), instant.cast("timestamp_ntz"))
    return F.lit(int(ms))
