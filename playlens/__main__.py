"""Run the daily path job from ``key=value`` arguments, for ``spark-submit`` or ``python -m``.

    python -m playlens startDate=20171118 outputPath=/reports dataDir=/tables tz=Asia/Shanghai

``startDate`` and ``outputPath`` are required.  The log is read from ``dataDir`` (a folder of
Parquet tables) or, without it, from the ``game_log`` table of the catalog database
``dbName``.  ``outputName``, ``tz`` (default UTC), ``path`` (default ``default``, read
from the folder's ``funnel_specs`` when given), ``layout`` (``transposed`` for one line per
field instead of one row per player) and ``encoding`` (default UTF-8) are
optional.  A run whose arguments are malformed is refused with the reason, as the launcher
does for requested runs.
"""

from __future__ import annotations

import sys

from playlens.operators import game_path
from playlens.plans.daily_job import JobOptions, run_daily_job
from playlens.plans.launch import launch_options
from playlens.session import build_session
from playlens.sources.database import read_catalog_log
from playlens.sources.tables import read_game_log, read_table

EXTRA_KEYS = ("dataDir", "tz", "path", "encoding", "layout")


def main(argv: list[str]) -> int:
    spark = build_session(app_name="playlens-daily-job")
    request = spark.createDataFrame([(0, argv)], "run_id bigint, args array<string>")
    decision = launch_options(request, with_reason=True).collect()[0]
    if not decision["valid"]:
        print(f"run not started: {decision['reason']}", file=sys.stderr)
        return 2
    if decision["output_path"] is None:
        print("run not started: no outputPath", file=sys.stderr)
        return 2
    extra = dict(a.split("=", 1) for a in argv if a.split("=", 1)[0] in EXTRA_KEYS)
    if "dataDir" in extra:
        log = read_game_log(spark, extra["dataDir"])
        spec = game_path.load_path_spec(read_table(spark, extra["dataDir"], "funnel_specs"),
                                       extra.get("path", "default"))
    else:
        log = read_catalog_log(spark, decision["db_name"] or "default")
        spec = game_path.PathSpec.default()
    options = JobOptions(start_date=decision["start_date"], output_path=decision["output_path"],
                         output_name=decision["output_name"], db_name=decision["db_name"],
                         tz=extra.get("tz", "UTC"), encoding=extra.get("encoding", "UTF-8"),
                         transposed=extra.get("layout") == "transposed")
    run = run_daily_job(log, options, spec)
    print(f"{run.path}\nfirst-day events: {run.day_events}\nplayers in the window: {run.active_players}")
    return 0


def cli() -> None:
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    cli()
