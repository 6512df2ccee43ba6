"""Named reports over a folder of Parquet tables.

Each function takes a session and the folder holding ``game_log.parquet`` and its companion
tables, and returns a DataFrame; those that sort, rank or write run jobs when called.  The daily window defaults to the three days from
local midnight of 2017-11-18 in Asia/Shanghai, the game's time zone; every function also
accepts its own start date, zone and path.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.calendar import local_date, local_midnight_ms, parse_start_date
from playlens.operators import approx, audience, daily_figures, game_path, matches, quality, report, sequences, sessions, timeline
from playlens.operators.ordering import with_position
from playlens.plans.daily_job import launch_runs
from playlens.plans.launch import launch_options, start_date_windows
from playlens.session import new_work_path, stored
from playlens.sources.layout import without_layout
from playlens.sources.database import MissingSourceError
from playlens.sources.tables import bind_log, read_game_log, read_table
from playlens.sources.views import publish_window_views, view_row_counts

START_DATE = "20171118"
TZ = "Asia/Shanghai"
# The log's span in local dates: the first day and the day after the last.
LOG_FIRST_DATE = "20171116"
LOG_END_DATE = "20171201"
DEFAULT_PATH = game_path.PathSpec.default()
MAX_GAMES = 5


def _window(start_date: str = START_DATE, tz: str = TZ, include_end: bool = True) -> timeline.Window:
    return timeline.Window.for_date(start_date, tz, days=3, include_end=include_end)


def _log_span(tz: str = TZ) -> tuple[int, int]:
    return (local_midnight_ms(parse_start_date(LOG_FIRST_DATE), tz),
            local_midnight_ms(parse_start_date(LOG_END_DATE), tz))


def _log(spark, data_dir) -> DataFrame:
    """The whole log with its own columns only, for reports over every row."""
    return without_layout(read_game_log(spark, data_dir))


def _windowed(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    return timeline.windowed_log(read_game_log(spark, data_dir), _window(start_date, tz))


def _day_one(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    return timeline.day_slice(read_game_log(spark, data_dir), _window(start_date, tz), day=1)


# Scans and filters ----------------------------------------------------------------------

def scan_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of the event log, columns checked and bound by name."""
    return _log(spark, data_dir)


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as the daily job reads it: every stored row, bound by name."""
    return _log(spark, data_dir)


def time_range_filter(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Rows of the three-day window, both ends included."""
    return timeline.window_filter(read_game_log(spark, data_dir), _window(start_date, tz))


def half_open_window_filter(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Rows of the three-day window with its end excluded."""
    return timeline.window_filter(read_game_log(spark, data_dir),
                                  _window(start_date, tz, include_end=False))


def day_index(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Row id, time and 24-hour day number of each window row."""
    return _windowed(spark, data_dir, start_date, tz).select("log_id", "time_ms", "day_id")


def calendar_day_index(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Local calendar day number of each window row, beside its 24-hour bucket."""
    window = _window(start_date, tz)
    rows = timeline.window_filter(read_game_log(spark, data_dir), window).select("log_id", "time_ms")
    return timeline.calendar_day_index(rows, window)


def day_slice(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """All columns of the window's first day, day number first."""
    return _day_one(spark, data_dir, start_date, tz)


def event_code_filter(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """New-account markers of the window's first day."""
    return timeline.event_code_filter(read_game_log(spark, data_dir), _window(start_date, tz))


def event_projection(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Player, time and code of each first-day row."""
    return timeline.event_projection(_day_one(spark, data_dir, start_date, tz))


def order_by_time(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """The windowed log sorted by time, row id and arrival, with a 1-based position."""
    rows = _windowed(spark, data_dir, start_date, tz)
    # Rows equal in time, id and arrival but not copies are ordered by their other fields.
    ties = ["player_uid", "logtype", "server_id", "match_id", "client_ver", "detail"]
    return with_position(rows, ["time_ms", "log_id", "ingest_ms", *ties])


def windowed_log_views(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Register the window's SQL views and count the rows of each."""
    names = publish_window_views(read_game_log(spark, data_dir), _window(start_date, tz))
    return view_row_counts(spark, names)


def log_views(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """The daily job's SQL views over the window, with their row counts."""
    return windowed_log_views(spark, data_dir, start_date, tz)


# Players and counts -----------------------------------------------------------------------

def new_users(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Distinct players with a new-account marker on the start date."""
    return audience.new_users(_day_one(spark, data_dir, start_date, tz))


def active_players(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Distinct players seen anywhere in the window."""
    return audience.distinct_players(_windowed(spark, data_dir, start_date, tz))


def day_event_count(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Number of rows on the window's first day."""
    return audience.count_rows(_day_one(spark, data_dir, start_date, tz))


def active_player_count(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Number of distinct players in the window, NULL counting as one."""
    return audience.count_players(_windowed(spark, data_dir, start_date, tz))


def daily_active_players(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Rows and distinct players per day of the window."""
    return audience.daily_activity(_windowed(spark, data_dir, start_date, tz))


def daily_new_users(spark, data_dir, tz=TZ) -> DataFrame:
    """New accounts per local date of the log, each player on the date of its first marker."""
    first = parse_start_date(LOG_FIRST_DATE).isoformat()
    last = (parse_start_date(LOG_END_DATE) - timedelta(days=1)).isoformat()
    return audience.daily_new_users(_log(spark, data_dir), tz, first, last)


def new_user_retention(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """How many of the start date's new users return on each day of the window."""
    return audience.new_user_retention(_windowed(spark, data_dir, start_date, tz))


def orphan_log_players(spark, data_dir) -> DataFrame:
    """Players of the log missing from the registry."""
    return audience.orphan_log_players(_log(spark, data_dir), read_table(spark, data_dir, "players"))


def first_event_per_player(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Each player's first window row: time, code and day."""
    return audience.first_event_per_player(_windowed(spark, data_dir, start_date, tz))


def top_active_players(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """The ten most active players of the start date, ties at the cut kept."""
    return audience.top_active_players(_day_one(spark, data_dir, start_date, tz), k=10)


def event_type_counts(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Rows and players per code and day, with the code's name and category."""
    return audience.event_type_counts(_windowed(spark, data_dir, start_date, tz),
                                      read_table(spark, data_dir, "log_types"))


def players_by_channel(spark, data_dir, tz=TZ) -> DataFrame:
    """Registrations per local date and normalised install channel over the log's span."""
    start, end = _log_span(tz)
    return audience.players_by_channel(read_table(spark, data_dir, "players"), tz, start, end)


def registration_audit(spark, data_dir, tz=TZ) -> DataFrame:
    """Players whose new-account marker and registration disagree, with the first issue that applies."""
    return audience.registration_audit(_log(spark, data_dir), read_table(spark, data_dir, "players"), *_log_span(tz))


def player_sessions(spark, data_dir) -> DataFrame:
    """Every player's sessions; a pause of more than 30 minutes starts a new one."""
    return sessions.player_sessions(_log(spark, data_dir))


def peak_online_players(spark, data_dir, tz=TZ) -> DataFrame:
    """Each local date's largest number of players online at once, and when it was first reached."""
    return sessions.peak_online(player_sessions(spark, data_dir), tz, *_log_span(tz))


def map_results(spark, data_dir, tz=TZ) -> DataFrame:
    """Results, players, wins and mean kills per local date and map."""
    return matches.map_results(_log(spark, data_dir), tz, *_log_span(tz))


# Sequences --------------------------------------------------------------------------------

def player_sequences(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Each player's first-day codes in time order."""
    return sequences.player_sequences(_day_one(spark, data_dir, start_date, tz))


def order_by_sequence(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Players ordered by their first-day event lists."""
    return sequences.order_by_sequence(_day_one(spark, data_dir, start_date, tz))


# Cleaning -------------------------------------------------------------------------------

def dedup_game_log(spark, data_dir) -> DataFrame:
    """One row per logged event, as it first arrived."""
    return quality.dedup_log(_log(spark, data_dir))


def game_log_quarantine(spark, data_dir, out_path: str | None = None) -> DataFrame:
    """Rows the analysis cannot use, with the reason; written with the clean rows as two tables.

    Both tables are written below ``out_path`` (a new folder under the shared
    checkpoint folder by default) and the quarantine is read back from its table.
    """
    log = _log(spark, data_dir)
    out = out_path or new_work_path(spark, "quarantine")
    clean_path, quarantine_path = quality.write_quarantine(log, os.path.join(out, "tables"))
    _, quarantined = quality.read_quarantine_tables(spark, clean_path, quarantine_path, log.columns)
    return quarantined


def late_arrival_report(spark, data_dir, tz=TZ) -> DataFrame:
    """Arrival lag per local event date over the log's span."""
    start, end = _log_span(tz)
    return quality.late_arrival_report(read_game_log(spark, data_dir), tz, start, end)


# Estimates --------------------------------------------------------------------------------

def approx_active_player_count(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Estimated distinct non-null players of the window."""
    return approx.approx_player_count(_windowed(spark, data_dir, start_date, tz))


def approx_daily_active_players(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Estimated distinct non-null players per day of the window."""
    return approx.approx_daily_players(_windowed(spark, data_dir, start_date, tz))


def approx_events_per_player_quantiles(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Approximate percentiles of first-day rows per player, with the exact maximum."""
    return approx.events_per_player_quantiles(_day_one(spark, data_dir, start_date, tz))


def approx_players_per_logtype(spark, data_dir) -> DataFrame:
    """Estimated distinct players and exact rows per event code over the whole log."""
    return approx.approx_players_per_code(_log(spark, data_dir))


# Launch requests --------------------------------------------------------------------------

def launch_args_parse(spark, data_dir) -> DataFrame:
    """Options and validity of each requested run."""
    return launch_options(read_table(spark, data_dir, "launch_args"))


def launched_runs(spark, data_dir, tz=TZ, encoding: str = "GB2312", output_root: str | None = None, path=DEFAULT_PATH) -> DataFrame:
    """Carry out every requested run on the database it names, and how each ended.

    Each run's report is written to its own ``outputPath`` as seen from ``output_root`` (a new
    folder under the shared checkpoint folder by default).
    """
    tables = {None: "game_log", "game_db": "game_log", "other_db": "other_log"}

    def read_log(database: str | None) -> DataFrame:
        if database not in tables:
            raise MissingSourceError(f"no database {database!r}")
        return bind_log(read_table(spark, data_dir, tables[database]))

    outcomes = launch_runs(spark, read_table(spark, data_dir, "launch_args"), read_log, path, tz,
                           output_root or new_work_path(spark, "runs"), encoding=encoding)
    rows = []
    for o in outcomes:
        status, run = "done" if o["run"] else "failed" if o["started"] else "rejected", o["run"]
        rows.append((o["run_id"], status, *((run.day_events, run.day_players, run.step_totals) if run else (None,) * 3)))
    return spark.createDataFrame(rows, "run_id bigint, status string, n_events bigint, n_players bigint, step_totals array<bigint>")


def incremental_daily_figures(spark, data_dir, tz=TZ, state_path: str | None = None) -> DataFrame:
    """Daily events, players and new users, kept up to date as each arrival date's rows come in.

    The state is kept in tables below ``state_path`` (a new folder under the shared checkpoint
    folder by default); a later call with the same folder takes only the arrival dates it lacks.
    """
    log, state = _log(spark, data_dir), state_path or new_work_path(spark, "daily-figures")
    arrived = local_date(F.col("ingest_ms"), tz)
    for (day,) in log.select(arrived.alias("day")).distinct().orderBy("day").collect():
        start = local_midnight_ms(day, tz)
        end = local_midnight_ms(day + timedelta(days=1), tz)
        batch = log.where((F.col("ingest_ms") >= start) & (F.col("ingest_ms") < end))
        daily_figures.add_batch(batch, state, day.isoformat(), tz)
    first, end = (parse_start_date(d) for d in (LOG_FIRST_DATE, LOG_END_DATE))
    return daily_figures.read_figures(spark, state).where((F.col("event_date") >= first) & (F.col("event_date") < end))


def start_date_window(spark, data_dir, tz=TZ) -> DataFrame:
    """Validity and window bounds of each requested start date."""
    return start_date_windows(read_table(spark, data_dir, "launch_args"), tz)


# Path -----------------------------------------------------------------------------------

def step_lookup(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """Each first-day row's path step, or the depths its cancel code rolls back."""
    return game_path.step_lookup(_day_one(spark, data_dir, start_date, tz), path)


def ordered_path(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """Final path depth per first-day player with cancel codes ignored."""
    plain = game_path.PathSpec(path.steps, {}, 1)
    return game_path.path_depths(_day_one(spark, data_dir, start_date, tz), plain)


def path_with_cancel(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """Final path depth per first-day player, cancel codes rolling unfinished paths back."""
    return game_path.path_depths(_day_one(spark, data_dir, start_date, tz), path)


def multi_game_path(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH,
                      max_games=MAX_GAMES) -> DataFrame:
    """Depth per first-day player and game, up to five games."""
    path = path.with_games(max_games)
    return game_path.game_depths(_day_one(spark, data_dir, start_date, tz), path)


def reach_vector(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """Per first-day player, the 50 reach flags as text."""
    vectors = game_path.reach_vectors(_day_one(spark, data_dir, start_date, tz), path)
    return game_path.reach_text(vectors)


def reach_vector_merge(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """Per player, the slot-wise sum of its reach vectors of each window day."""
    rows = _windowed(spark, data_dir, start_date, tz).where(F.col("day_id") <= 3)
    daily = game_path.reach_vectors(rows, path, keys=("player_uid", "day_id"))
    return game_path.reach_text(game_path.merge_reach_vectors(daily))


def path_step_totals(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """Number of first-day players reaching each path step."""
    return game_path.step_totals(game_path.path_depths(_day_one(spark, data_dir, start_date, tz), path), path)


def daily_path_step_totals(spark, data_dir, start_date=START_DATE, tz=TZ,
                             path=DEFAULT_PATH) -> DataFrame:
    """Players reaching each path step on each of the window's three days, each day's
    events folded on their own."""
    rows = _windowed(spark, data_dir, start_date, tz).where(F.col("day_id") <= 3)
    states = game_path.final_states(rows, path, keys=("player_uid", "day_id"))
    return game_path.step_totals_by(states.select("day_id", F.col("state").alias("depth")), path, ["day_id"])


def new_user_path(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """First-day path step totals for the start date's new users and for everyone else."""
    markers = {"n_markers": F.col("logtype") == timeline.NEW_ACCOUNT_CODE}
    depths = game_path.fold_paths(_day_one(spark, data_dir, start_date, tz), {"depth": path}, counts=markers)
    cohort = F.when(F.col("n_markers") > 0, "new").otherwise("existing").alias("cohort")
    return game_path.step_totals_by(depths.select(cohort, "depth"), path, ["cohort"])


def path_by_channel(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """First-day path step totals per normalised install channel of the player registry.

    Players missing from the registry (and the NULL player) form the group 'unregistered'.
    The depths are already partitioned by player, so the join shuffles only the registry.
    """
    depths = game_path.path_depths(_day_one(spark, data_dir, start_date, tz), path)
    registry = read_table(spark, data_dir, "players").select(
        "player_uid", audience.normalised_channel(F.col("channel")).alias("channel"))
    joined = depths.join(registry, "player_uid", "left").select(
        F.coalesce(F.col("channel"), F.lit("unregistered")).alias("channel"), "depth")
    return game_path.step_totals_by(joined, path, ["channel"])


def path_depth_distribution(spark, data_dir, start_date=START_DATE, tz=TZ,
                              path=DEFAULT_PATH) -> DataFrame:
    """Number of first-day players at each final path depth."""
    return game_path.depth_distribution(game_path.path_depths(_day_one(spark, data_dir, start_date, tz), path))


def path_conversion(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """First-day step totals with the share kept from the previous step and from the entry."""
    return game_path.conversion(path_step_totals(spark, data_dir, start_date, tz, path))


def step_durations(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """How long first-day players take from each path step to the next: median and 90th percentile."""
    times = game_path.step_times(_day_one(spark, data_dir, start_date, tz), path)
    return game_path.step_waits(stored(times, "step-times"), path)


def cancel_effect(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """How many first-day players end lower because of cancel codes (they never end higher)."""
    both = {"depth": path, "plain": game_path.PathSpec(path.steps, {}, 1)}
    depths = game_path.fold_paths(_day_one(spark, data_dir, start_date, tz), both)
    return depths.agg(F.count(F.lit(1)).alias("n_players"), F.count_if(F.col("depth") != F.col("plain")).alias("n_changed"))


def games_finished_distribution(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH,
                                max_games=MAX_GAMES) -> DataFrame:
    """Number of first-day players per count of finished games, up to five games."""
    path = path.with_games(max_games)
    return game_path.games_finished(game_path.final_states(_day_one(spark, data_dir, start_date, tz), path), path)


def path_spec_check(spark, data_dir) -> DataFrame:
    """Each path definition of the spec table: its size, whether it is usable, and why not."""
    return game_path.spec_checks(read_table(spark, data_dir, "funnel_specs"))


def path_by_spec(spark, data_dir, start_date=START_DATE, tz=TZ) -> DataFrame:
    """Final first-day depth of every player under every usable path of the spec table."""
    specs = game_path.load_valid_specs(read_table(spark, data_dir, "funnel_specs"))
    return game_path.depths_by_spec(_day_one(spark, data_dir, start_date, tz), specs)


# Reports ----------------------------------------------------------------------------------

def report_transpose(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH) -> DataFrame:
    """The first-day path result laid out as report lines in numbered segments, players in id order."""
    vectors = game_path.reach_vectors(_day_one(spark, data_dir, start_date, tz), path)
    return report.transpose_report(vectors, ["player_uid"])


def report_csv_sink(spark, data_dir, start_date=START_DATE, tz=TZ, path=DEFAULT_PATH,
                    encoding: str = "GB2312", out_path: str | None = None) -> DataFrame:
    """Write the first-day path result as a CSV report in ``encoding`` and read it back."""
    vectors = game_path.reach_vectors(_day_one(spark, data_dir, start_date, tz), path)
    target = os.path.join(out_path or new_work_path(spark, "report"), "path.csv")
    report.write_csv_report(vectors, target, encoding)
    return report.read_csv_report(spark, target, "player_uid BIGINT, reach STRING", encoding)

