"""Properties of the path on seeded random logs, against a brute-force Python fold."""

import random

import pytest

from playlens.operators import game_path

CODES = [1, 2, 3, 4, 5, 6, 7, 8, 9, 2010, None]


def brute_state(events, spec):
    """Plain Python reading of the path rules over time-ordered codes."""
    step_of, cancels, n = spec.step_of(), spec.cancels, spec.n_steps
    games, depth = 0, 0
    for code in events:
        if games >= spec.max_games:
            break
        if code in cancels:
            back, up = cancels[code]
            if back < depth <= up:
                depth = back
        elif code in step_of and step_of[code] == depth:
            depth += 1
            if depth == n:
                games, depth = games + 1, 0
    return games * n + depth


def random_log(seed, n_players=40, max_events=60):
    rng = random.Random(seed)
    rows, log_id = [], 0
    for p in range(n_players):
        player = None if p == 0 else p
        t = 1_000_000
        for _ in range(rng.randint(0, max_events)):
            t += rng.choice([0, 0, 1, 500, 70_000, 3_600_000])
            log_id += 1
            rows.append((t, player, log_id, rng.choice(CODES)))
    return rows


def expected(rows, spec):
    per = {}
    for t, p, i, c in sorted(rows, key=lambda r: (r[0], r[2])):
        per.setdefault(p, []).append(c)
    return {p: brute_state(cs, spec) for p, cs in per.items()}


SCHEMA = "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint"


@pytest.mark.parametrize("seed", [11, 12, 13])
@pytest.mark.parametrize("games", [1, 3, 5])
def test_fold_matches_brute_force(spark, seed, games):
    rows = random_log(seed)
    spec = game_path.PathSpec.default(max_games=games)
    want = expected(rows, spec)
    df = spark.createDataFrame(rows, SCHEMA)
    for chunk in [None, 1000, 60_000]:
        got = {r.player_uid: r.state for r in game_path.final_states(df, spec, chunk).collect()}
        assert got == want


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = random_log(21)
    spec = game_path.PathSpec.default()
    base = {r.player_uid: r.depth for r in game_path.path_depths(spark.createDataFrame(rows, SCHEMA), spec).collect()}
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SCHEMA).repartition(13)
    assert {r.player_uid: r.depth for r in game_path.path_depths(df, spec).collect()} == base


def test_unmapped_events_change_nothing(spark):
    rows = random_log(22)
    spec = game_path.PathSpec.default()
    noisy = rows + [(t + 1, p, 10**9 + i, c) for i, (t, p, _, _) in enumerate(rows)
                    for c in [7] if i % 2 == 0]
    a = {r.player_uid: r.depth for r in game_path.path_depths(spark.createDataFrame(rows, SCHEMA), spec).collect()}
    b = {r.player_uid: r.depth for r in game_path.path_depths(spark.createDataFrame(noisy, SCHEMA), spec).collect()}
    assert a == b


def test_totals_never_rise_and_one_game_equals_single(spark):
    df = spark.createDataFrame(random_log(23), SCHEMA)
    spec = game_path.PathSpec.default()
    totals = [r.n_players for r in sorted(game_path.step_totals(game_path.path_depths(df, spec), spec).collect())]
    assert all(a >= b for a, b in zip(totals, totals[1:]))
    single = {r.player_uid: r.depth for r in game_path.path_depths(df, spec).collect()}
    games = {r.player_uid: r.depth for r in game_path.game_depths(df, spec.with_games(1)).collect()}
    assert {p: d for p, d in single.items() if d} == games


def test_other_path_shapes(spark):
    rows = random_log(24)
    spec = game_path.PathSpec(steps=((1,), (2, 3), (9,)), cancels={6: (0, 2)}, max_games=2)
    want = expected(rows, spec)
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.player_uid: r.state for r in game_path.final_states(df, spec, 5000).collect()} == want


@pytest.mark.parametrize("seed", [31, 32])
def test_cancels_never_raise_a_depth(spark, seed):
    df = spark.createDataFrame(random_log(seed), SCHEMA)
    spec = game_path.PathSpec.default()
    with_cancel = {r.player_uid: r.depth for r in game_path.path_depths(df, spec).collect()}
    plain = {r.player_uid: r.depth for r in game_path.path_depths(df, game_path.PathSpec(spec.steps, {})).collect()}
    assert with_cancel.keys() == plain.keys()
    assert all(with_cancel[p] <= plain[p] for p in plain)
    assert any(with_cancel[p] < plain[p] for p in plain)


@pytest.mark.parametrize("games", [1, 5])
def test_exact_copies_match_the_row_by_row_fold(spark, games):
    rng = random.Random(41)
    rows = random_log(41)
    copies = rows + [r for r in rows if rng.random() < 0.3] + [r for r in rows if rng.random() < 0.1]
    spec = game_path.PathSpec.default(max_games=games)
    want = expected(copies, spec)
    df = spark.createDataFrame(copies, SCHEMA)
    for chunk in [None, 1000]:
        assert {r.player_uid: r.state for r in game_path.final_states(df, spec, chunk).collect()} == want
    specs = {"default": game_path.PathSpec.default(), "quick": game_path.PathSpec(((1,), (2, 3), (9,)))}
    by_spec = {(r.funnel_id, r.player_uid): r.depth for r in game_path.depths_by_spec(df, specs).collect()}
    assert by_spec == {(name, p): d for name, s in specs.items() for p, d in expected(copies, s).items()}


def test_one_step_path_counts_every_copy(spark):
    spec = game_path.PathSpec(steps=((1,),), max_games=3)
    rows = [(10, 1, 5, 1), (10, 1, 5, 1), (20, 1, 6, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.player_uid: r.state for r in game_path.final_states(df, spec).collect()} == {1: 2}
    assert {r.player_uid: r.state for r in game_path.final_states(df, spec, None).collect()} == {1: 2}
