"""Times at which path steps were reached, and the waits between them."""

import random

from playlens.operators import game_path

COLUMNS = "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint"


def test_waits_of_a_hand_worked_log(spark):
    # Made up: player 1 quits after landing and starts again from the lobby depth; the NULL player
    # reaches step 1 at once; player 3 never gets past the lobby.
    rows = [(1000, 1, 1, 1), (2000, 1, 2, 2), (3000, 1, 3, 4), (50_000, 1, 4, 6), (60_000, 1, 5, 3), (61_000, 1, 6, 5),
            (7000, None, 7, 1), (7000, None, 8, 3), (8000, 3, 9, 1), (None, 3, 10, 2)]
    spec = game_path.PathSpec.default()
    times = game_path.step_times(spark.createDataFrame(rows[:-1], COLUMNS), spec)
    got = {tuple(r) for r in game_path.step_waits(times, spec).collect()}
    assert got == {(1, 2, 0, 59_000), (2, 1, 1000, 1000), (3, 0, None, None), (4, 0, None, None)}


def test_times_equal_a_plain_fold(spark):
    draw, spec = random.Random(3), game_path.PathSpec.default()
    rows = [(draw.randrange(60_000), draw.randrange(20), i, draw.choice([1, 2, 3, 4, 5, 6, 8, 9, 77])) for i in range(1500)]
    want = {}
    for ms, player, _, code in sorted(rows, key=lambda r: (r[0], r[2])):
        held = want.setdefault(player, [])
        if code == 6 and 1 < len(held) <= 4:
            del held[1:]
        elif len(held) < 5 and code in spec.steps[len(held)]:
            held.append(ms)
    got = game_path.step_times(spark.createDataFrame(rows, COLUMNS), spec).collect()
    assert {r.player_uid: r.times[:r.depth] for r in got} == want
