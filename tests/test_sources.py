"""Event-log binding, the database reader's ranges, and the SQL views."""

import pytest
from pyspark.sql import functions as F

from playlens.operators import timeline
from playlens.sources import database, tables, views
from conftest import data_dir
from helpers import rows_of


def test_columns_bound_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, "x")],
                               "logtype bigint, log_id bigint, time_ms bigint, player_uid bigint, extra string")
    bound = tables.bind_log(df)
    assert bound.columns == ["time_ms", "player_uid", "log_id", "logtype", "extra"]
    assert tuple(bound.collect()[0]) == (3, 4, 2, 1, "x")


@pytest.mark.parametrize("schema", ["time_ms bigint, player_uid bigint, log_id bigint",
                                    "time_ms int, player_uid bigint, log_id bigint, logtype bigint",
                                    "time_ms bigint, player_uid string, log_id bigint, logtype bigint"])
def test_bad_schemas_fail_before_output(spark, schema):
    with pytest.raises(tables.SchemaError):
        tables.bind_log(spark.createDataFrame([], schema))


@pytest.mark.parametrize("splits", [1, 3, 16])
def test_range_predicates_cover_each_row_once(spark, splits):
    log = tables.read_game_log(spark, data_dir("odd"))
    preds = database.range_predicates("time_ms", 1510761600000, 1512057600000, splits)
    parts = [log.where(F.expr(p)) for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    assert rows_of(union) == rows_of(log)


def test_missing_database_or_table(spark, scratch):
    with pytest.raises(database.MissingSourceError):
        database.read_catalog_log(spark, "no_such_db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS empty_db LOCATION '{scratch}/empty_db.db'")
    with pytest.raises(database.MissingSourceError):
        database.read_catalog_log(spark, "empty_db")


def test_views_can_be_published_twice(spark):
    log = tables.read_game_log(spark, data_dir("sf0.001"))
    window = timeline.Window.for_date("20171118", "Asia/Shanghai")
    for _ in range(2):
        names = views.publish_window_views(log, window)
    counts = {r.view_name: r.n_rows for r in views.view_row_counts(spark, names).collect()}
    assert counts["log3"] == timeline.windowed_log(log, window).count()
    assert spark.sql("SELECT count(*) FROM log3 WHERE day_id = 1").collect()[0][0] == \
        timeline.day_slice(log, window).count()


def test_columns_bound_from_other_names(spark):
    df = spark.createDataFrame([(5, 7, 9, 2010, "x")], "time bigint, playerUId bigint, id bigint, logtype bigint, extra string")
    bound = tables.bind_log(df, {"time": "time_ms", "playerUId": "player_uid", "id": "log_id"})
    assert bound.columns == ["time_ms", "player_uid", "log_id", "logtype", "extra"]
    with pytest.raises(tables.SchemaError):
        tables.bind_log(df, {"nope": "time_ms"})


def test_a_log_keeps_its_own_date_column(spark):
    """An arrival date called event_date neither filters rows nor is dropped."""
    window = timeline.Window.for_date("20171118", "Asia/Shanghai")
    late = spark.createDataFrame([(window.start_ms + 5, 1, 1, 1, "2017-12-24")], "time_ms bigint, player_uid bigint, log_id bigint, logtype bigint, event_date string")
    for rows in (timeline.windowed_log(late, window), timeline.day_slice(late, window, day=1)):
        assert [r.event_date for r in rows.collect()] == ["2017-12-24"]
