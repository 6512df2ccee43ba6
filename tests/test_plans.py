"""Physical plans: ranges reach the scan, columns are pruned, work stays in the JVM."""

from playlens.plans import queries
from conftest import data_dir


import pytest


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_pushed_to_scan(spark):
    text = plan(queries.day_slice(spark, data_dir("sf0.01")))
    assert "PushedFilters" in text and "GreaterThanOrEqual(time_ms,1510934400000)" in text
    assert "LessThan(time_ms,1511020800000)" in text


def test_projection_prunes_columns(spark):
    text = plan(queries.event_projection(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<time_ms:bigint,player_uid:bigint,logtype:bigint>" in text


def test_path_shuffles_on_player_only(spark):
    from playlens.operators import game_path, timeline
    from playlens.sources.tables import read_game_log
    rows = timeline.day_slice(read_game_log(spark, data_dir("sf0.01")), timeline.Window.for_date("20171118", "Asia/Shanghai"))
    plain = plan(game_path.path_depths(rows, game_path.PathSpec.default(), chunk_ms=None))
    assert plain.count("Exchange hashpartitioning") == 1
    chunked = plan(game_path.path_depths(rows, game_path.PathSpec.default()))
    assert chunked.count("Exchange hashpartitioning") == 2
    for text in (plain, chunked):
        assert "Python" not in text and "ReadSchema: struct<time_ms:bigint,player_uid:bigint,log_id:bigint,logtype:bigint>" in text


def test_counts_combine_before_shuffle(spark):
    text = plan(queries.daily_active_players(spark, data_dir("sf0.01")))
    assert "partial_count" in text


def test_no_report_uses_cross_joins_or_python(spark):
    import inspect
    folder = data_dir("sf0.001")
    names = [n for n, fn in inspect.getmembers(queries, inspect.isfunction)
             if fn.__module__ == queries.__name__ and not n.startswith("_")
             and n not in ("game_log_quarantine", "report_csv_sink")]
    assert len(names) > 40
    for name in names:
        text = plan(getattr(queries, name)(spark, folder))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                    "FlatMapGroupsInPandas", "MapInPandas"):
            assert bad not in text, (name, bad)
