"""The whole daily job: window, first day, path, report."""

import os

from playlens.operators import game_path
from playlens.plans.daily_job import JobOptions, launch_runs, run_daily_job
from playlens.sources.tables import read_game_log, read_table
from conftest import data_dir


def test_transposed_report_written(spark, scratch):
    folder = data_dir("sf0.01")
    spec = game_path.load_path_spec(read_table(spark, folder, "funnel_specs"), "default")
    opts = JobOptions(start_date="20171118", output_path=scratch, output_name="r.csv", tz="Asia/Shanghai",
                      encoding="GB2312", transposed=True)
    run = run_daily_job(read_game_log(spark, folder), opts, spec)
    path = run.path
    from playlens.plans import queries
    assert run.day_events == queries.day_event_count(spark, folder).collect()[0].n_events
    assert run.day_players == 134
    assert run.step_totals == [r.n_players for r in queries.path_step_totals(spark, folder).orderBy("step").collect()]
    assert run.active_players == queries.active_player_count(spark, folder).collect()[0].n_players
    lines = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path))
                     if f.startswith("part-")).decode("gb2312").splitlines()
    assert [line.split(",", 1)[0] for line in lines] == ["player_uid", "reach"]
    players = lines[0].split(",")[1:]
    assert len(players) == 134
    assert lines[1].count('"[') == 134


def test_launcher_runs_only_valid_requests(spark, scratch):
    folder = data_dir("sf0.001")
    spec = game_path.PathSpec.default()
    outcomes = launch_runs(spark, read_table(spark, folder, "launch_args"), lambda database: read_game_log(spark, folder), spec,
                           tz="Asia/Shanghai", output_root=scratch)
    started = {o["run_id"] for o in outcomes if o["started"]}
    assert 1000262 not in started and 1000356 not in started and 1000371 not in started
    assert 1000048 in started and 1000423 in started
    for o in outcomes:
        assert o["started"] == (o["path"] is not None and os.path.isdir(o["path"]))
        assert o["started"] or o["reason"]
