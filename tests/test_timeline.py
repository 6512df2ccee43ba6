"""Window bounds, day numbers and their edge cases."""

import pytest
from pyspark.sql import functions as F

from playlens.functions.calendar import StartDateError, midnight_ms_column, start_date_column, window_bounds
from playlens.operators import game_path, timeline

UTC_START = 1510963200000
SHANGHAI_START = 1510934400000


def test_bounds_in_two_zones():
    assert window_bounds("20171118", "UTC")[0] == UTC_START
    assert window_bounds("20171118", "Asia/Shanghai") == (SHANGHAI_START, 1511020800000, 1511193600000)


@pytest.mark.parametrize("text", ["20171332", "20170229", "2017-11-18", " 20171118", "２０１７１１２５", "", "2017111"])
def test_invalid_start_dates(text):
    with pytest.raises(StartDateError):
        window_bounds(text, "UTC")


@pytest.mark.parametrize("tz,date,bounds", [
    ("America/New_York", "20240309", (1709960400000, 1710216000000)),
    ("America/New_York", "20241102", (1730520000000, 1730782800000)),
    ("America/New_York", "20171104", (1509768000000, 1510030800000)),
])
def test_daylight_saving_windows(tz, date, bounds):
    start, _, end = window_bounds(date, tz)
    assert (start, end) == bounds


def test_column_bounds_agree_with_python(spark):
    dates = ["20171118", "20240309", "20241102", "20171104", "20200229", "20171332", None]
    df = spark.createDataFrame([(d,) for d in dates], "s string")
    for tz in ["UTC", "Asia/Shanghai", "America/New_York"]:
        day = start_date_column(F.col("s"))
        got = df.select("s", midnight_ms_column(day, tz).alias("a"), midnight_ms_column(day, tz, 3).alias("c")).collect()
        for r in got:
            if r.s in (None, "20171332"):
                assert r.a is None and r.c is None
            else:
                start, _, end = window_bounds(r.s, tz)
                assert (r.a, r.c) == (start, end)


@pytest.fixture(scope="module")
def edge_log(spark):
    offsets = [-1, 0, 86_399_999, 86_400_000, 259_199_999, 259_200_000, 259_200_001]
    rows = [(UTC_START + o, i, i, 7) for i, o in enumerate(offsets)] + [(None, 99, 99, 7)]
    return spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")


def test_inclusive_window_and_day_numbers(edge_log):
    window = timeline.Window.for_date("20171118", "UTC")
    got = {r.log_id: r.day_id for r in timeline.windowed_log(edge_log, window).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3, 5: 4}


def test_half_open_window(edge_log):
    window = timeline.Window.for_date("20171118", "UTC", include_end=False)
    assert sorted(r.log_id for r in timeline.window_filter(edge_log, window).collect()) == [1, 2, 3, 4]


def test_consecutive_half_open_windows_partition_six_days(spark):
    rows = [(UTC_START + o, 1, o, 7) for o in range(-3_600_000, 6 * 86_400_000 + 3_600_000, 1_800_000)]
    df = spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    a = timeline.window_filter(df, timeline.Window.for_date("20171118", "UTC", include_end=False))
    b = timeline.window_filter(df, timeline.Window.for_date("20171121", "UTC", include_end=False))
    six = timeline.window_filter(df, timeline.Window.for_date("20171118", "UTC", days=6, include_end=False))
    assert sorted(r.log_id for r in a.union(b).collect()) == sorted(r.log_id for r in six.collect())


def test_day_slice_and_code_filter(edge_log, spark):
    window = timeline.Window.for_date("20171118", "UTC")
    assert sorted(r.log_id for r in timeline.day_slice(edge_log, window).collect()) == [1, 2]
    markers = spark.createDataFrame([(UTC_START, 1, 1, 2010), (UTC_START + 5, 1, 2, 2010),
                                     (UTC_START + 86_400_000, 2, 3, 2010), (UTC_START, 3, 4, None)],
                                    "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
    assert sorted(r.log_id for r in timeline.event_code_filter(markers, window).collect()) == [1, 2]


def test_calendar_days_differ_from_buckets_across_clock_change(spark):
    window = timeline.Window.for_date("20171104", "America/New_York")
    last_hour = window.end_ms - 1_800_000
    df = spark.createDataFrame([(window.start_ms, 1), (last_hour, 2)], "time_ms bigint, log_id bigint")
    got = {r.log_id: (r.day_id, r.bucket_id) for r in timeline.calendar_day_index(df, window).collect()}
    assert got == {1: (1, 1), 2: (3, 4)}
    assert window.end_ms - window.start_ms == 73 * 3_600_000


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_timestamp_event_times_match_epoch_ms(spark, scratch, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        # Made-up events around the window's edges and its days, with path codes.
        offsets = [-1, 0, 1, 3_600_000, 86_399_999, 86_400_000, 200_000_000, 259_200_000, 259_200_001]
        rows = [(SHANGHAI_START + o, i % 3, i, [1, 2, 4, 8, 9, 6, 1, 2, 3][i]) for i, o in enumerate(offsets)]
        base = spark.createDataFrame(rows, "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint")
        as_ts = base.select(F.timestamp_millis("time_ms").alias("ts"), "player_uid", "log_id", "logtype")
        as_ntz = base.select(F.to_timestamp_ntz(F.date_format(F.convert_timezone(
            F.lit(session_zone), F.lit("UTC"), F.timestamp_millis("time_ms").cast("timestamp_ntz")),
            "yyyy-MM-dd HH:mm:ss.SSS")).alias("ts"), "player_uid", "log_id", "logtype")
        window = timeline.Window.for_date("20171118", "Asia/Shanghai")

        def days(df, col):
            return {r.log_id: r.day_id for r in timeline.windowed_log(df, window, col).collect()}

        def calendar(df, col):
            return {r.log_id: (r.day_id, r.bucket_id)
                    for r in timeline.calendar_day_index(timeline.window_filter(df, window, col), window, col).collect()}

        def states(df, col):
            day = timeline.day_slice(df, window, 1, col)
            return {r.player_uid: r.state for r in game_path.final_states(day, game_path.PathSpec.default(),
                                                                        1000, time_col=col).collect()}

        for df in (as_ts, as_ntz):
            assert days(df, "ts") == days(base, "time_ms")
            assert calendar(df, "ts") == calendar(base, "time_ms")
            assert states(df, "ts") == states(base, "time_ms")
        as_ts.write.parquet(f"{scratch}/ts")
        text = timeline.day_slice(spark.read.parquet(f"{scratch}/ts"), window, 1, "ts") \
            ._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_column_and_python_date_rules_agree(spark):
    from playlens.functions.calendar import StartDateError, is_valid_start_date, parse_start_date
    texts = ["00000101", "00010101", "09991231", "99991231", "19000229", "20000229", "20171131", "2017111８"]
    got = {r.s: r.ok for r in spark.createDataFrame([(t,) for t in texts], "s string")
           .select("s", is_valid_start_date(F.col("s")).alias("ok")).collect()}

    def python_ok(t):
        try:
            parse_start_date(t)
            return True
        except StartDateError:
            return False
    assert got == {t: python_ok(t) for t in texts}
