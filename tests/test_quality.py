"""Deduplication, quarantine, exact quantiles and global positions against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from playlens.operators import quality
from playlens.operators.ordering import with_position
from playlens.operators.quantiles import exact_quantile

LOG = ("time_ms bigint, player_uid bigint, log_id bigint, logtype bigint, server_id int, match_id bigint, "
       "ingest_ms bigint, client_ver string, detail string")


def test_dedup_keeps_first_arrival(spark):
    # Made-up copies of three events: resends with a later arrival, and exact repeats.
    rows = [(10, 1, 100, 1, 1, None, 50, "v", "a"), (10, 1, 100, 1, 1, None, 40, "v", "b"),
            (10, 1, 100, 1, 1, None, 40, "v", None), (11, 2, 101, 2, None, 5, 60, None, "x"),
            (11, 2, 101, 2, None, 5, 60, None, "x"), (11, 2, 102, 2, None, 5, 60, None, "x")]
    got = {r.log_id: r for r in quality.dedup_log(spark.createDataFrame(rows, LOG)).collect()}
    assert len(got) == 3
    assert (got[100].ingest_ms, got[100].detail) == (40, None)
    assert got[102].player_uid == 2


def test_quarantine_reasons_in_order(spark, scratch):
    # Rows made up for the test, each broken in the way its reason names.
    rows = [(None, None, 1, None, 1, None, 5, None, None), (5, None, 2, None, 1, None, 5, None, None),
            (5, 1, 3, None, 1, None, 5, None, None), (6, 1, 4, 1, 1, None, 5, None, None),
            (5, 1, 5, 1, 1, None, 5, None, None), (5, 1, 5, 1, 1, None, 5, None, None),
            (5, 1, 6, 99999, 1, None, 9, None, None)]
    log = spark.createDataFrame(rows, LOG)
    clean_path, q_path = quality.write_quarantine(log, f"{scratch}/tables")
    clean, quarantined = quality.read_quarantine_tables(spark, clean_path, q_path, log.columns)
    assert {r.log_id: r.reason for r in quarantined.collect()} == \
        {1: "null_time", 2: "null_player", 3: "null_code", 4: "after_arrival"}
    assert sorted(r.log_id for r in clean.collect()) == [5, 5, 6]
    assert clean.columns == log.columns == spark.read.parquet(clean_path).columns


def test_quarantine_tables_exist_without_rows(spark, scratch):
    good, bad = (5, 1, 5, 1, 1, None, 5, None, None), (None, 1, 1, 1, 1, None, 5, None, None)
    for name, rows in (("clean", [good]), ("broken", [bad]), ("empty", [])):
        log = spark.createDataFrame(rows, LOG)
        paths = quality.write_quarantine(log, f"{scratch}/{name}")
        clean, quarantined = quality.read_quarantine_tables(spark, *paths, log.columns)
        assert (clean.count(), quarantined.count()) == (rows.count(good), rows.count(bad))


def _brute_quantile(values, q):
    values = sorted(values)
    k = math.ceil(q * len(values) - 1e-12)
    return values[max(k, 1) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantile_matches_sorting(spark, seed):
    rng = random.Random(seed)
    data = []
    for g in range(5):
        n = rng.choice([1, 2, 7, 100, 1000])
        for _ in range(n):
            data.append((g, rng.choice([rng.randint(-5, 5), rng.randint(-10**15, 10**15), rng.randint(0, 3000)])))
    df = spark.createDataFrame(data, "g int, v bigint")
    for q in [0.5, 0.99, 1.0, 0.001]:
        got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", q).collect()}
        want = {g: _brute_quantile([v for gg, v in data if gg == g], q) for g in range(5)}
        assert got == want


def test_exact_quantile_extreme_values(spark):
    data = [(1, -(2 ** 63)), (1, 2 ** 63 - 1), (1, 0), (1, -1)]
    df = spark.createDataFrame(data, "g int, v bigint")
    got = {q: exact_quantile(df, ["g"], "v", q).collect()[0].quantile for q in [0.25, 0.5, 0.75, 1.0]}
    assert got == {0.25: -(2 ** 63), 0.5: -1, 0.75: 0, 1.0: 2 ** 63 - 1}


def test_positions_follow_sort(spark):
    rng = random.Random(5)
    data = [(rng.randint(0, 50), rng.choice([None, rng.randint(0, 3)]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "a int, b int, id int").repartition(7)
    got = with_position(df, ["a", "b", "id"]).collect()
    want = sorted(data, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
    assert [r.position for r in got] == sorted(r.position for r in got)
    assert sorted((r.position, r.id) for r in got) == [(i + 1, w[2]) for i, w in enumerate(want)]


def _brute_order(rows):
    lists = {}
    for t, p, i, c in rows:
        lists.setdefault(p, []).append((t, i, c is not None, c or 0))
    key = {p: sorted(v) for p, v in lists.items()}
    ordered = sorted(key, key=lambda p: (key[p], p is not None, p or 0))
    return [(i + 1, p) for i, p in enumerate(ordered)]


def test_order_by_sequence_with_shared_prefixes(spark):
    from playlens.operators.sequences import order_by_sequence
    # Invented lists that share prefixes, extend one another, differ in a NULL code, and
    # belong to the NULL player.
    base = [(100, 1, 1), (200, 2, 2), (300, 3, 3), (400, 4, 4), (500, 5, None)]
    rows = []
    for player, n in [(1, 5), (2, 3), (3, 5), (None, 4), (4, 1), (5, 2)]:
        rows += [(t, player, i, c) for t, i, c in base[:n]]
    rows += [(300, 6, 3, None)] + [(t, 6, i, c) for t, i, c in base[:2]]
    rows += [(50, 7, 9, 1), (60, 8, 10, 1)] + [(t, 7, 20 + k, 1) for k, t in enumerate(range(1000, 1040))]
    rows += [(t, 9, 20 + k, 1) for k, t in enumerate(range(1000, 1041))] + [(50, 9, 9, 1)]
    df = spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    got = sorted(tuple(r) for r in order_by_sequence(df.repartition(5)).collect())
    assert got == _brute_order(rows)


def test_order_by_sequence_without_ties(spark):
    from playlens.operators.sequences import order_by_sequence
    rows = [(10 * p, p, p, 1) for p in range(20)] + [(5, None, 99, None)]
    df = spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    assert sorted(tuple(r) for r in order_by_sequence(df).collect()) == _brute_order(rows)


@pytest.mark.parametrize("seed", [3, 4])
def test_order_by_sequence_random_shared_prefixes(spark, seed):
    from playlens.operators.sequences import order_by_sequence
    rng = random.Random(seed)
    # Made-up lists cut from a few common stems, so many players tie on long prefixes.
    stems = [[(100 + 10 * i, 1000 + i, rng.choice([1, 2, None])) for i in range(rng.randint(1, 20))]
             for _ in range(3)]
    rows = []
    for p in list(range(25)) + [None]:
        stem = rng.choice(stems)
        cut = rng.randint(1, len(stem))
        tail = [(500 + 10 * i, 5000 + i, rng.choice([3, None])) for i in range(rng.randint(0, 3))]
        rows += [(t, p, i, c) for t, i, c in stem[:cut] + tail]
    df = spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    assert sorted(tuple(r) for r in order_by_sequence(df.repartition(4)).collect()) == _brute_order(rows)


def test_equal_keys_spread_over_partitions(spark):
    # Made-up copies of one event, far more than any one partition should hold.
    old = spark.conf.get("spark.sql.shuffle.partitions")
    old_coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Small data would otherwise be merged back into one partition after the range shuffle.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20_000).select(F.lit(7).alias("k"), F.lit("same").alias("v")).repartition(4)
        ranked = with_position(df, ["k"])
        parts = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
        assert sorted(r.position for r in ranked.collect()) == list(range(1, 20_001))
        assert parts > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old_coalesce)


def test_lateness_and_new_accounts_on_timestamp_times(spark):
    from conftest import data_dir
    from playlens.operators import audience
    from playlens.sources.tables import read_game_log
    log = read_game_log(spark, data_dir("sf0.001"))
    stamped = log.withColumn("time_ms", F.timestamp_millis("time_ms")).withColumn("ingest_ms", F.timestamp_millis("ingest_ms"))
    start, end = 1510761600000, 1512057600000
    from helpers import rows_of
    assert rows_of(quality.late_arrival_report(stamped, "Asia/Shanghai", start, end)) == \
        rows_of(quality.late_arrival_report(log, "Asia/Shanghai", start, end))
    assert rows_of(audience.daily_new_users(stamped, "Asia/Shanghai", "2017-11-16", "2017-11-30")) == \
        rows_of(audience.daily_new_users(log, "Asia/Shanghai", "2017-11-16", "2017-11-30"))


@pytest.mark.parametrize("rows_per_range", [50, 1_000_000])
def test_places_within_hot_and_null_groups(spark, monkeypatch, rows_per_range):
    from playlens.operators import ordering
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    draw = random.Random(9)
    rows = [(draw.choice([None, 1, 2, 3, 3, 3, 3, 3, 3]), draw.choice([None, *range(400)]), i) for i in range(2000)]
    want, seen = {}, {}
    for g, v, i in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2])):
        want[i] = seen[g] = seen.get(g, -1) + 1
    df = spark.createDataFrame(rows, "g int, v int, id int").withColumn("set", F.col("g").isNotNull()).withColumn("g", F.coalesce("g", F.lit(0)))
    got = ordering.with_place(df.repartition(7), ["set", "g"], ["v", "id"], "place").collect()
    assert {r.id: r.place for r in got} == want
