"""The daily path job as one call, and the launcher that decides which requested runs start.

The job reads the event log, keeps the three-day window of the start date, runs each player of
its first day through the path, lays the results out as reach vectors and writes them as a CSV
report, transposed or row by row.  It also reports the figures daily runs are watched by: the first
day's rows and the window's distinct players.  Runs on one database share one scan of its log.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.calendar import DAY_MS, epoch_ms
from playlens.operators import game_path, report, timeline
from playlens.plans.launch import launch_options
from playlens.session import stored

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOptions:
    start_date: str
    output_path: str
    output_name: str | None = None
    db_name: str | None = None
    tz: str = "UTC"
    encoding: str = "UTF-8"
    transposed: bool = False


@dataclass(frozen=True)
class JobRun:
    path: str
    day_events: int
    active_players: int
    day_players: int
    step_totals: list[int]


def window_results(log_df: DataFrame, windows: list[timeline.Window], spec: game_path.PathSpec,
                   chunk_ms: int | None = game_path.DEFAULT_CHUNK_MS) -> DataFrame:
    """Every player of each window, from one scan of the log.

    One row per window (``start_ms``) and player: rows on the window's first day (``day_events``)
    and the reach vector of that day.  A row counts for every window that holds it.
    """
    narrow = log_df.select("player_uid", "log_id", "logtype", "time_ms")
    rows = narrow.where(reduce(or_, (w.contains(narrow, "time_ms") for w in windows)))
    rows = rows.withColumn("time_ms", epoch_ms(rows, "time_ms"))
    bounds = F.array(*[F.struct(F.lit(w.start_ms).alias("start_ms"), F.lit(w.end_ms).alias("end_ms")) for w in windows])
    holds = F.filter(bounds, lambda w: F.col("time_ms").between(w["start_ms"], w["end_ms"]))
    rows = rows.withColumn("start_ms", F.explode(F.transform(holds, lambda w: w["start_ms"])))
    # Rows of later days only tell that the player was there, so they need no time or code.
    first_day = F.col("time_ms") < F.col("start_ms") + DAY_MS
    rows = rows.select("start_ms", "player_uid", "log_id", first_day.alias("first_day"), F.when(first_day, F.col("logtype")).alias("logtype"),
                       F.when(first_day, F.col("time_ms")).otherwise(F.col("start_ms")).alias("time_ms"))
    states = game_path.fold_paths(rows, {"state": spec}, chunk_ms, ("start_ms", "player_uid"), {"day_events": F.col("first_day")})
    return states.select("start_ms", "player_uid", "day_events", game_path.reach_of(F.col("state"), spec).alias("reach"))


@dataclass(frozen=True)
class DayFigures:
    day_events: int = 0
    active_players: int = 0
    day_players: int = 0
    step_totals: tuple = ()


def day_figures(results: DataFrame, windows: list[timeline.Window], spec: game_path.PathSpec) -> dict[int, DayFigures]:
    """Figures of each window of ``results`` by its start: rows of its first day, players of the
    window and of that day, and players whose first game reached each step; one aggregate."""
    reached = [F.coalesce(F.sum(F.get("reach", F.lit(step))), F.lit(0)) for step in range(spec.n_steps)]
    found = results.groupBy("start_ms").agg(F.sum("day_events"), F.count(F.lit(1)), F.count_if(F.col("day_events") > 0), F.array(*reached))
    none = DayFigures(step_totals=(0,) * spec.n_steps)
    return {w.start_ms: none for w in windows} | {start: DayFigures(*counts, tuple(steps)) for start, *counts, steps in found.collect()}


def default_output_name(window: timeline.Window, run_time: datetime) -> str:
    return f"{run_time:%Y%m%d_%H%M%S}_job_result_from_{window.start_ms}.csv"


def write_report(results: DataFrame, figures: DayFigures, window: timeline.Window, options: JobOptions) -> JobRun:
    """Write the report of one window of ``results``: an entry for every player of its first day."""
    name = options.output_name or default_output_name(window, datetime.now(ZoneInfo(options.tz)))
    path = os.path.join(options.output_path, name)
    players = results.where((F.col("start_ms") == window.start_ms) & (F.col("day_events") > 0)).select("player_uid", "reach")
    if options.transposed:
        lines = report.transpose_report(players, ["player_uid"])
        report.write_transposed_report(lines, path, options.encoding)
    else:
        report.write_csv_report(players, path, options.encoding)
    return JobRun(path, figures.day_events, figures.active_players, figures.day_players, list(figures.step_totals))


def run_daily_job(log_df: DataFrame, options: JobOptions, spec: game_path.PathSpec) -> JobRun:
    """Compute the first-day path result, write it, and report the run's figures."""
    window = timeline.Window.for_date(options.start_date, options.tz)
    results = stored(window_results(log_df, [window], spec), "path-result")
    run = write_report(results, day_figures(results, [window], spec)[window.start_ms], window, options)
    log.info("%d first-day events, %d players in the window, report at %s", run.day_events, run.active_players, run.path)
    return run


def _own_folder(request, output_root: str | None) -> str | None:
    """Where a run writes: a folder of its own below its ``outputPath``, so that runs that share an
    output name keep apart.  With ``output_root`` the path starts there."""
    path = request["output_path"]
    if output_root is not None:
        path = os.path.join(output_root, (path or "").split("://")[-1].lstrip("/"))
    return path and os.path.join(path, f"run_{request['run_id']}")


def launch_runs(spark: SparkSession, requests: DataFrame, read_log: Callable[[str | None], DataFrame],
                spec: game_path.PathSpec, tz: str = "UTC", output_root: str | None = None, dry_run: bool = False,
                encoding: str = "UTF-8", transposed: bool = False) -> list[dict]:
    """Carry out every valid request and report how each request ended.

    ``read_log`` gives the event log of the database that a request names; it is scanned once for
    all dates asked of it.  The request table is small by nature (one row per submitted run), so its
    decisions are brought to the driver.  A run that fails, for whatever reason, is reported with
    its error and the others go on; a database that cannot be read fails only its own runs.  A
    report has one row per player, or with ``transposed`` one line per field, which only suits
    results that fit in a line.
    """
    outcomes, wanted = [], {}
    for d in launch_options(requests, with_reason=True).orderBy("run_id").collect():
        folder = _own_folder(d, output_root)
        reason = d["reason"] or (None if folder else "no outputPath")
        outcome = {"run_id": d["run_id"], "started": reason is None, "reason": reason, "path": None, "run": None}
        outcomes.append(outcome)
        if reason:
            log.warning("run %s not started: %s", d["run_id"], reason)
            continue
        options = JobOptions(start_date=d["start_date"], output_path=folder, output_name=d["output_name"],
                             db_name=d["db_name"], tz=tz, encoding=encoding, transposed=transposed)
        wanted.setdefault(d["db_name"], []).append((outcome, options, timeline.Window.for_date(d["start_date"], tz)))

    def failed(outcome: dict, error: Exception) -> None:
        log.error("run %s failed", outcome["run_id"], exc_info=error)
        outcome["reason"] = f"failed: {(str(error) or type(error).__name__).splitlines()[0]}"

    for database, runs in {} if dry_run else wanted.items():
        windows = list({window.start_ms: window for *_, window in runs}.values())
        try:
            results = stored(window_results(read_log(database), windows, spec), "path-results", by="start_ms")
            figures = day_figures(results, windows, spec)
        except Exception as error:
            for outcome, *_ in runs:
                failed(outcome, error)
            continue
        for outcome, options, window in runs:
            try:
                outcome["run"] = write_report(results, figures[window.start_ms], window, options)
                outcome["path"] = outcome["run"].path
            except Exception as error:
                failed(outcome, error)
    return outcomes
