"""Launch requests: argument parsing, validity and window bounds."""

import re

import pytest

from playlens.plans import launch
from playlens.plans.daily_job import launch_runs
from playlens.operators import game_path
from playlens.sources.database import MissingSourceError
from playlens.sources.tables import bind_log

SCHEMA = "run_id bigint, args array<string>"
# Requests made up for the test, covering each way an argument list can be wrong.
REQUESTS = [
    (1, ["startDate=20171118", "outputPath=/out/", "dbName=game_db"]),
    (2, ["startDate=20171332"]),
    (3, ["startDate=20170229"]),
    (4, ["startDate=20171118", "outputPath"]),
    (5, ["startDate="]),
    (6, []),
    (7, ["startDate=20171120", "outputPath=/data/a=b"]),
    (8, [" startDate=20171121"]),
    (9, ["startDate=20171119", "startDate=20171123"]),
    (10, ["STARTDATE=20171124"]),
    (11, ["startDate=２０１７１１２５"]),
    (12, ["startDate=20171118", "timeZone=Asia/Shanghai", "outputName=结果.csv"]),
    (13, ["startDate=20171122 "]),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, SCHEMA)


def test_options_and_validity(requests):
    got = {r.run_id: r for r in launch.launch_options(requests, with_reason=True).collect()}
    assert [k for k, r in sorted(got.items()) if r.valid] == [1, 9, 12]
    assert got[1].output_path == "/out/" and got[1].db_name == "game_db"
    assert got[9].start_date == "20171123"
    assert got[12].output_name == "结果.csv"
    assert got[4].start_date == "20171118" and got[4].reason == "malformed argument"
    assert got[7].output_path is None and got[7].start_date == "20171120"
    assert got[8].start_date is None and got[10].start_date is None
    assert got[6].reason == "no arguments"
    assert got[2].reason == "startDate is not a real yyyyMMdd date"
    assert all(r.reason for r in got.values() if not r.valid)


def test_start_date_windows(requests):
    got = {r.run_id: r for r in launch.start_date_windows(requests, "Asia/Shanghai").collect()}
    assert sorted(got) == [1, 2, 3, 4, 7, 9, 11, 12, 13]
    assert (got[1].ok, got[1].start_ms, got[1].next_day_ms, got[1].end_ms) == \
        (True, 1510934400000, 1511020800000, 1511193600000)
    assert not got[13].ok and got[13].start_ms is None
    assert not got[11].ok and not got[2].ok


def test_only_valid_runs_start(spark, requests):
    log = spark.createDataFrame([], "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    outcomes = {o["run_id"]: o for o in launch_runs(spark, requests, lambda database: log, game_path.PathSpec.default(),
                                                    tz="Asia/Shanghai", dry_run=True)}
    assert {k for k, o in outcomes.items() if o["started"]} == {1}
    assert outcomes[9]["reason"] == "no outputPath"
    assert all(o["reason"] for o in outcomes.values() if not o["started"])


def test_runs_read_their_own_database_and_fail_alone(spark, scratch):
    # Two made-up game worlds.  The first two runs share a name, the third has no database, the log
    # of the fourth has a column of the wrong type, and the fifth's name is no possible file name.
    day = 1510934400000
    columns = "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint"
    logs = {"one": spark.createDataFrame([(day, 1, 1, 1)], columns), "two": spark.createDataFrame([(day, 2, 1, 1), (day, 3, 2, 1)], columns),
            "text": spark.createDataFrame([(day, 2, 1, "1")], columns.replace("logtype bigint", "logtype string"))}
    scans = []

    def read_log(database):
        scans.append(database)
        if database not in logs:
            raise MissingSourceError(f"database {database!r} does not exist")
        return bind_log(logs[database])

    wanted = [("a.csv", "one"), ("a.csv", "two"), ("b.csv", "none"), ("c.csv", "text"), ("d" * 300, "two"), ("结果.csv", "two")]
    runs = [(i, ["startDate=20171118", f"outputPath={scratch}", f"outputName={name}", f"dbName={database}"]) for i, (name, database) in enumerate(wanted)]
    runs.append((6, ["startDate=20171117", f"outputPath={scratch}", "dbName=two"]))
    outcomes = launch_runs(spark, spark.createDataFrame(runs, SCHEMA), read_log, game_path.PathSpec.default(), tz="Asia/Shanghai")
    assert [o["reason"] is None for o in outcomes] == [bool(o["path"]) for o in outcomes] == [True, True, False, False, False, True, True]
    assert all(o["started"] for o in outcomes) and sorted(scans) == ["none", "one", "text", "two"]
    for i, players in [(0, {"1"}), (1, {"2", "3"}), (5, {"2", "3"}), (6, set())]:
        lines = spark.read.text(outcomes[i]["path"]).collect()
        assert {line[0].split(",")[0] for line in lines} - {"player_uid"} == players
    assert outcomes[1]["path"] == f"{scratch}/run_1/a.csv"
    assert re.fullmatch(rf"{scratch}/run_6/\d{{8}}_\d{{6}}_job_result_from_1510848000000\.csv", outcomes[6]["path"])
    run = outcomes[6]["run"]
    assert (run.day_events, run.day_players, run.active_players, run.step_totals) == (0, 0, 2, [0] * 5)


def _python_options(args):
    """Plain Python reading of the argument rules."""
    from datetime import datetime
    opts = {}
    well = True
    for a in args:
        parts = a.split("=")
        if len(parts) != 2 or parts[1] == "":
            well = False
            continue
        opts[parts[0]] = parts[1]
    start = opts.get("startDate")
    date_ok = False
    if start is not None and re.fullmatch(r"[0-9]{8}", start):
        try:
            datetime.strptime(start, "%Y%m%d")
            date_ok = True
        except ValueError:
            pass
    return (start, opts.get("outputPath"), opts.get("outputName"), opts.get("dbName"),
            bool(args) and well and date_ok)


def test_random_argument_lists_match_python_rules(spark):
    import random
    rng = random.Random(17)
    keys = ["startDate", "outputPath", "outputName", "dbName", "STARTDATE", " startDate", "tz", ""]
    def value():
        return rng.choice(["", "20171118", "20171332", "20170229", "20000229", "19991231", "2017111",
                           f"{rng.randint(10000000, 99999999)}", "/a=b", "/out/", "x y", "２０１７"])
    requests = []
    for run in range(400):
        args = []
        for _ in range(rng.randint(0, 5)):
            shape = rng.random()
            k = rng.choice(keys)
            if shape < 0.1:
                args.append(k)
            elif shape < 0.2:
                args.append(f"{k}={value()}={value()}")
            else:
                args.append(f"{k}={value()}")
        requests.append((run, args))
    df = spark.createDataFrame(requests, SCHEMA)
    got = {r.run_id: (r.start_date, r.output_path, r.output_name, r.db_name, r.valid)
           for r in launch.launch_options(df).collect()}
    assert got == {run: _python_options(args) for run, args in requests}
