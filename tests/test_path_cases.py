"""Hand-traced path cases: each rule of the state machine on a small invented log."""

import random

import pytest
from pyspark.sql import functions as F

from playlens.operators import game_path
from helpers import rows_of

START = 1510934400000
# Player -> codes in time order, one second apart; expected depth with one game, and per game
# with up to five games.
CASES = {
    101: ([1, 2, 4, 8, 9], 5, [5]),
    102: ([1, 3, 5, 8, 9], 5, [5]),
    103: ([1], 1, [1]),
    104: ([2, 4, 8, 9], 0, [0]),
    105: ([1, 4, 8, 9], 1, [1]),
    106: ([1, 4, 2], 2, [2]),
    107: ([1, 1, 2, 3, 2], 2, [2]),
    108: ([1, 2, 4, 1, 8], 4, [4]),
    109: ([1, 2, 6], 1, [1]),
    110: ([1, 2, 4, 8, 6], 1, [1]),
    111: ([1, 2, 4, 8, 9, 6], 5, [5]),
    112: ([1, 6, 2], 2, [2]),
    113: ([6], 0, [0]),
    114: ([1, 2, 4, 6, 8, 9], 1, [1]),
    115: ([1, 2, 4, 6, 3, 5, 8, 9], 5, [5]),
    116: ([7, 2010], 0, [0]),
    117: ([1, 7, 2, 2010, 4], 3, [3]),
    118: ([1, 2, 4, 8, 9, 1, 2], 5, [5, 2]),
    119: ([1, 2, 4, 8, 9, 1, 2, 4, 6], 5, [5, 1]),
    120: ([1, 2, 4, 8, 9] * 6, 5, [5, 5, 5, 5, 5]),
}


@pytest.fixture(scope="module")
def log(spark):
    rows, log_id = [], 1
    for player, (codes, _, _) in CASES.items():
        for i, code in enumerate(codes):
            rows.append((START + 1000 * i, player, log_id, code))
            log_id += 1
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")


@pytest.mark.parametrize("chunk_ms", [None, 1000, 2500, 60_000])
def test_single_game_depths(log, chunk_ms):
    got = {r.player_uid: r.depth for r in game_path.path_depths(log, game_path.PathSpec.default(), chunk_ms).collect()}
    assert got == {p: d for p, (_, d, _) in CASES.items()}


@pytest.mark.parametrize("chunk_ms", [None, 1000, 3000])
def test_multi_game_depths(log, chunk_ms):
    got = {}
    for r in game_path.game_depths(log, game_path.PathSpec.default(max_games=5), chunk_ms).collect():
        got.setdefault(r.player_uid, {})[r.game] = r.depth
    want = {p: dict(enumerate(games)) for p, (_, _, games) in CASES.items() if any(games)}
    assert got == want


def test_step_totals(log):
    spec = game_path.PathSpec.default()
    totals = game_path.step_totals(game_path.path_depths(log, spec), spec)
    assert sorted(tuple(r) for r in totals.collect()) == [(0, 17), (1, 12), (2, 9), (3, 8), (4, 7)]


def test_reach_vector_slots(log):
    spec = game_path.PathSpec.default(max_games=5)
    vectors = {r.player_uid: r.reach for r in game_path.reach_vectors(log, spec).collect()}
    assert len(vectors[118]) == 50
    assert [i for i, v in enumerate(vectors[118]) if v] == [0, 1, 2, 3, 4, 10, 11]
    single = {r.player_uid: r.reach for r in game_path.reach_vectors(log, game_path.PathSpec.default()).collect()}
    assert all(sum(v) == CASES[p][1] and v[:CASES[p][1]] == [1] * CASES[p][1] for p, v in single.items())


def test_merge_sums_slots(spark):
    vectors = spark.createDataFrame([(1, [1, 0, 1]), (1, [1, 1, 0]), (2, [0, 0, 1]), (None, [1, 1, 1])],
                                    "player_uid bigint, reach array<bigint>")
    merged = {r.player_uid: r.reach for r in game_path.merge_reach_vectors(vectors, size=3).collect()}
    assert merged == {1: [2, 1, 1], 2: [0, 0, 1], None: [1, 1, 1]}


def test_ties_broken_by_row_id(spark):
    rows = [(START, 1, 1, 1), (START, 1, 2, 2), (START, 2, 2, 1), (START, 2, 1, 2)]
    df = spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    got = {r.player_uid: r.depth for r in game_path.path_depths(df, game_path.PathSpec.default()).collect()}
    assert got == {1: 2, 2: 1}


def test_null_codes_ignored_and_null_player_grouped(spark):
    rows = [(START, None, 1, 1), (START + 1, None, 2, 2), (START + 2, 0, 3, 1), (START + 3, 0, 4, None)]
    df = spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    got = rows_of(game_path.path_depths(df, game_path.PathSpec.default()))
    assert got == {(None, 2): 1, (0, 1): 1}


def test_empty_input_gives_zero_totals(spark):
    df = spark.createDataFrame([], "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    spec = game_path.PathSpec.default()
    assert game_path.path_depths(df, spec).count() == 0
    assert sorted(tuple(r) for r in game_path.step_totals(game_path.path_depths(df, spec), spec).collect()) == \
        [(s, 0) for s in range(5)]
