"""Approximate reports stay within their stated error of the exact figures."""

import pytest
from pyspark.sql import functions as F

from playlens.plans import queries
from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_two_percent(spark, duck, folder):
    d = data_dir(folder)
    con = duck(folder)
    w = "time_ms BETWEEN 1510934400000 AND 1511193600000"
    exact = con.sql(f"SELECT count(DISTINCT player_uid) FROM game_log WHERE {w}").fetchall()[0][0]
    est = queries.approx_active_player_count(spark, d).collect()[0].n_players
    assert abs(est - exact) <= 0.02 * exact
    daily = dict(con.sql(f"SELECT (time_ms - 1510934400000) // 86400000 + 1, count(DISTINCT player_uid) "
                         f"FROM game_log WHERE {w} GROUP BY 1").fetchall())
    got = {r.day_id: r.n_players for r in queries.approx_daily_active_players(spark, d).collect()}
    assert set(got) == set(daily)
    assert all(abs(got[k] - daily[k]) <= 0.02 * daily[k] for k in daily)
    per_code = {r[0]: r[1:] for r in con.sql(
        "SELECT logtype, count(DISTINCT player_uid), count(*) FROM game_log "
        "WHERE logtype IS NOT NULL AND player_uid IS NOT NULL GROUP BY 1").fetchall()}
    got = {r.logtype: (r.n_players, r.n_events) for r in queries.approx_players_per_logtype(spark, d).collect()}
    assert set(got) == set(per_code)
    for code, (players, events) in per_code.items():
        assert got[code][1] == events and abs(got[code][0] - players) <= 0.02 * players


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_ranks(spark, duck, folder):
    counts = sorted(r[0] for r in duck(folder).sql(
        "SELECT count(*) FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000 "
        "AND player_uid IS NOT NULL GROUP BY player_uid").fetchall())
    n = len(counts)
    rows = queries.approx_events_per_player_quantiles(spark, data_dir(folder)).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.max_value == counts[-1]
        lo = sum(1 for c in counts if c < r.value)
        hi = sum(1 for c in counts if c <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


@pytest.mark.parametrize("n", [1_000, 100_000, 1_000_000])
def test_sketch_accuracy_at_larger_counts(spark, n):
    from playlens.operators.approx import approx_players
    ids = spark.range(n).select((F.col("id") * 7919 + 13).alias("player_uid"))
    est = ids.union(ids).agg(approx_players().alias("n")).collect()[0].n
    assert abs(est - n) <= 0.02 * n
