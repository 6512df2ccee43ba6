"""The path reports against plain Python on the stored log, odd rows included."""

from collections import Counter

import pytest

from conftest import data_dir
from playlens.operators.game_path import PathSpec, PathSpecError
from playlens.plans import queries
from test_properties import brute_state

DAY = (1510934400000, 1511020800000)
SHORT = PathSpec(steps=((1,), (4, 5), (8,)), cancels={6: (0, 2)})


def first(value):
    return value is not None, value or 0


def players_codes(duck, folder):
    """Each first-day player's codes by time, row id and code."""
    rows = duck(folder).sql(f"SELECT player_uid, time_ms, log_id, logtype FROM game_log WHERE time_ms >= {DAY[0]} AND time_ms < {DAY[1]}").fetchall()
    codes = {}
    for player, *_, code in sorted(rows, key=lambda r: (r[1], r[2], first(r[3]))):
        codes.setdefault(player, []).append(code)
    return codes


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("path", [PathSpec.default(), SHORT])
def test_depths_totals_and_games(spark, duck, folder, path):
    codes, n = players_codes(duck, data_dir(folder).rsplit("/", 1)[-1]), path.n_steps
    depth = {player: brute_state(seen, path) for player, seen in codes.items()}
    got = queries.path_with_cancel(spark, data_dir(folder), path=path)
    assert got.dtypes == [("player_uid", "bigint"), ("depth", "int")]
    assert dict(map(tuple, got.collect())) == depth
    totals = queries.path_step_totals(spark, data_dir(folder), path=path)
    assert totals.dtypes == [("step", "int"), ("n_players", "bigint")]
    assert sorted(map(tuple, totals.collect())) == [(s, sum(d > s for d in depth.values())) for s in range(n)]
    games = queries.multi_game_path(spark, data_dir(folder), path=path)
    assert games.dtypes == [("player_uid", "bigint"), ("game", "int"), ("depth", "int")]
    want = Counter()
    for player, seen in codes.items():
        finished, rest = divmod(brute_state(seen, path.with_games(5)), n)
        want.update([(player, g, n) for g in range(finished)] + [(player, finished, rest)] * (rest > 0))
    assert Counter(map(tuple, games.collect())) == want
    plain = {player: brute_state(seen, PathSpec(path.steps, {})) for player, seen in codes.items()}
    assert tuple(queries.cancel_effect(spark, data_dir(folder), path=path).first()) == (len(codes), sum(plain[p] != d for p, d in depth.items()))
    new = {player for player, seen in codes.items() if 2010 in seen}
    cohorts = {(r.cohort, r.step): r.n_players for r in queries.new_user_path(spark, data_dir(folder), path=path).collect()}
    assert cohorts == {(name, s): sum(d > s and (p in new) == (name == "new") for p, d in depth.items()) for name in ("new", "existing") for s in range(n)}


@pytest.mark.parametrize("rows", [[(1, 0, None), (1, 1, None)], [(1, 0, None), (2, 2, None)], [(1, 0, None), (2, 1, None), (3, 1, 1)]])
def test_invalid_paths_fail(rows):
    with pytest.raises(PathSpecError):
        PathSpec.from_rows(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_launched_runs(spark, folder):
    root, day_ms = data_dir(folder), 86_400_000
    options = {r.run_id: r for r in queries.launch_args_parse(spark, root).collect()}
    starts = {r.run_id: r.start_ms for r in queries.start_date_window(spark, root).collect()}
    logs = {name: spark.read.parquet(f"{root}/{name}.parquet").select("time_ms", "log_id", "logtype", "player_uid").collect() for name in ("game_log", "other_log")}
    want = {}
    for run, o in options.items():
        log = {None: "game_log", "game_db": "game_log", "other_db": "other_log"}.get(o.db_name)
        if not o.valid or log is None:
            want[run] = ("failed" if o.valid else "rejected", None, None, None)
            continue
        rows = sorted((r for r in logs[log] if r.time_ms is not None and starts[run] <= r.time_ms < starts[run] + day_ms), key=lambda r: (r.time_ms, r.log_id, first(r.logtype)))
        codes = {}
        for r in rows:
            codes.setdefault(r.player_uid, []).append(r.logtype)
        depths = [brute_state(seen, PathSpec.default()) for seen in codes.values()]
        want[run] = ("done", len(rows), len(codes), [sum(d > s for d in depths) for s in range(5)])
    got = queries.launched_runs(spark, root)
    assert got.dtypes[1:] == [("status", "string"), ("n_events", "bigint"), ("n_players", "bigint"), ("step_totals", "array<bigint>")]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
