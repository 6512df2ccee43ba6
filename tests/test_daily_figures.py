"""Daily figures kept batch by batch, against figures of the whole log at once."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from playlens.operators import daily_figures
from playlens.plans import queries

COLUMNS = "log_id bigint, time_ms bigint, player_uid bigint, logtype bigint, ingest_ms bigint"
DAY = 86_400_000
START = 1510848000000  # 2017-11-17 00:00 in the zone


def date_of(ms):
    return (datetime(1970, 1, 1) + timedelta(hours=8, milliseconds=ms)).date()


def at_once(rows):
    """The figures of ``rows`` (log_id, time, player, code, arrival), computed from all of them."""
    def order(r):
        return [(v is not None, v or 0) for v in (r[4], r[1], r[2], r[3])]
    events = {}
    for r in sorted(rows, key=order):
        events.setdefault(r[0], r)
    per, firsts = defaultdict(lambda: [0, set(), 0, set()]), {}
    for _, t, player, code, arrival in events.values():
        if t is None:
            continue
        figures = per[date_of(t)]
        figures[0] += 1
        figures[1].add(player)
        figures[3].add(date_of(arrival))
        if code == 2010 and player is not None:
            firsts[player] = min(t, firsts.get(player, t))
    for t in firsts.values():
        per[date_of(t)][2] += 1
    return {d: (n, len(players), new, len(batches)) for d, (n, players, new, batches) in per.items()}


def kept(spark, state):
    return {r[0]: tuple(r)[1:] for r in daily_figures.read_figures(spark, state).collect()}


# Made up: a late marker that moves player 7 to an earlier date, copies in a later batch, an event
# whose first arrival has no time, the NULL player, and an event from a wrong clock.
ROWS = [
    (1, START + 5, 7, 2010, START + DAY), (2, START + 9, None, 1, START + DAY), (3, None, 8, 1, START + DAY), (2, START + 9, None, 1, START + DAY),
    (3, START + 1, 8, 1, START + 2 * DAY), (4, START - DAY, 7, 2010, START + 2 * DAY), (1, START + 5, 7, 2010, START + 2 * DAY), (5, START + 8, None, 2010, START + 2 * DAY),
    (6, 5, 9, 2010, START + 3 * DAY), (7, START + DAY, 9, 2010, START + 3 * DAY),
]


def test_late_markers_copies_and_repeated_batches(spark, scratch):
    state = f"{scratch}/state"
    for i in range(3):
        rows = [r for r in ROWS if r[4] == START + (i + 1) * DAY]
        batch = spark.createDataFrame(rows, COLUMNS)
        assert daily_figures.add_batch(batch, state, f"batch {i}", "Asia/Shanghai")
        assert kept(spark, state) == at_once([r for r in ROWS if r[4] <= START + (i + 1) * DAY])
        assert not daily_figures.add_batch(batch, state, f"batch {i}", "Asia/Shanghai")
        assert daily_figures.add_batch(batch, state, f"batch {i} again", "Asia/Shanghai")
        assert kept(spark, state) == at_once([r for r in ROWS if r[4] <= START + (i + 1) * DAY])


@pytest.mark.parametrize("stop_before", ["arrivals", "players", "markers", "figures"])
def test_a_stopped_batch_is_done_again(spark, scratch, monkeypatch, stop_before):
    state, batches = f"{scratch}/state", [spark.createDataFrame(ROWS[:4], COLUMNS), spark.createDataFrame(ROWS[4:], COLUMNS)]
    daily_figures.add_batch(batches[0], state, "1", "Asia/Shanghai")
    append = daily_figures._State.append

    def stop(self, table, *rest):
        if table == stop_before:
            raise RuntimeError("lost")
        return append(self, table, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(daily_figures._State, "append", stop)
        with pytest.raises(RuntimeError):
            daily_figures.add_batch(batches[1], state, "2", "Asia/Shanghai")
    assert kept(spark, state) == at_once(ROWS[:4])
    daily_figures.add_batch(batches[1], state, "2", "Asia/Shanghai")
    assert {d: f[:3] for d, f in kept(spark, state).items()} == {d: f[:3] for d, f in at_once(ROWS).items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_the_whole_log(spark, scratch, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/game_log.parquet").select("log_id", "time_ms", "player_uid", "logtype", "ingest_ms")
    want = {d: f for d, f in at_once([tuple(r) for r in log.collect()]).items() if "2017-11-16" <= str(d) <= "2017-11-30"}
    for _ in range(2):
        got = queries.incremental_daily_figures(spark, data_dir(folder), state_path=f"{scratch}/state")
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
