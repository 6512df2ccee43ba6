"""Launch requests: raw ``key=value`` arguments to job options, and whether a run may start.

An argument is well-formed when splitting it at every ``=`` gives exactly a key and a
non-empty value.  Keys are matched exactly (case and spaces count), unknown keys are
ignored, and a later argument overrides an earlier one with the same key.  A run is valid
when its list is non-empty, every argument is well-formed, and ``startDate`` is a real
``yyyyMMdd`` date.  Everything is a column expression over the request table, so any number
of requests is decided in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.calendar import is_valid_start_date, midnight_ms_column, start_date_column

# Job options and the argument key that sets each.
OPTION_KEYS = {
    "start_date": "startDate",
    "output_path": "outputPath",
    "output_name": "outputName",
    "db_name": "dbName",
}


def parsed_arguments(args):
    """The argument list as structs of key, value and whether the argument is well-formed."""
    def parse(arg):
        parts = F.split(arg, "=", -1)
        value = F.get(parts, 1)
        ok = (F.size(parts) == 2) & (F.length(value) > 0)
        return F.struct(F.get(parts, 0).alias("key"), value.alias("value"),
                        F.coalesce(ok, F.lit(False)).alias("ok"))
    return F.transform(args, parse)


def option_value(parsed, key: str):
    """The value of the last well-formed argument with ``key``, NULL when there is none."""
    matches = F.filter(parsed, lambda p: p["ok"] & (p["key"] == F.lit(key)))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1)["value"])


def launch_options(requests: DataFrame, args_col: str = "args", with_reason: bool = False) -> DataFrame:
    """One row per request: its options, ``valid``, and optionally why it may not start."""
    parsed = parsed_arguments(F.col(args_col))
    options = requests.select("run_id", parsed.alias("_p"), F.col(args_col).alias("_args"))
    opts = {name: option_value(F.col("_p"), key) for name, key in OPTION_KEYS.items()}
    all_ok = F.forall(F.col("_p"), lambda p: p["ok"])
    non_empty = F.size(F.col("_args")) > 0
    date_ok = is_valid_start_date(opts["start_date"])
    valid = F.coalesce(non_empty & all_ok & date_ok, F.lit(False))
    cols = [F.col("run_id")] + [v.alias(k) for k, v in opts.items()] + [valid.alias("valid")]
    if with_reason:
        reason = (F.when(~non_empty, F.lit("no arguments"))
                  .when(~all_ok, F.lit("malformed argument"))
                  .when(opts["start_date"].isNull(), F.lit("no startDate"))
                  .when(~date_ok, F.lit("startDate is not a real yyyyMMdd date")))
        cols.append(reason.alias("reason"))
    return options.select(*cols)


def start_date_windows(requests: DataFrame, tz: str, days: int = 3, args_col: str = "args") -> DataFrame:
    """Per request with a well-formed ``startDate``: whether it is valid and its window bounds."""
    start = option_value(parsed_arguments(F.col(args_col)), OPTION_KEYS["start_date"])
    dated = requests.select("run_id", start.alias("start_date")).where(F.col("start_date").isNotNull())
    day = start_date_column(F.col("start_date"))
    return dated.select(
        "run_id", "start_date", is_valid_start_date(F.col("start_date")).alias("ok"),
        midnight_ms_column(day, tz).alias("start_ms"),
        midnight_ms_column(day, tz, 1).alias("next_day_ms"),
        midnight_ms_column(day, tz, days).alias("end_ms"))
