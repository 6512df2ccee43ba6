"""Each named report equals its oracle SQL, run by DuckDB over the same tables."""

import os
import tempfile

import pytest

from playlens.plans import queries
from helpers import duck_rows, rows_of

SQL_DIR = os.path.join(os.path.dirname(queries.__file__), "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle_sql(spark, duck, folder, name):
    from conftest import data_dir
    df = getattr(queries, name)(spark, data_dir(folder))
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        want, cols = duck_rows(duck(folder), fh.read())
    assert df.columns == cols
    assert rows_of(df) == want


@pytest.fixture(scope="module")
def by_date(spark):
    """sf0.01 with game_log laid out by local event date; the other tables copied beside it."""
    from conftest import TABLES, data_dir
    from playlens.sources.layout import write_log_by_date
    from playlens.sources.tables import read_table
    root = tempfile.mkdtemp(prefix="playlens-by-date-")
    write_log_by_date(read_table(spark, data_dir("sf0.01"), "game_log"), os.path.join(root, "game_log.parquet"),
                      "Asia/Shanghai")
    for t in TABLES[1:]:
        read_table(spark, data_dir("sf0.01"), t).write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


@pytest.mark.parametrize("name", NAMES)
def test_query_on_date_partitioned_log(spark, duck, by_date, name):
    df = getattr(queries, name)(spark, by_date)
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        want, cols = duck_rows(duck("sf0.01"), fh.read())
    assert df.columns == cols
    assert rows_of(df) == want


def test_day_slice_reads_only_its_dates(spark, by_date):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = queries.day_slice(spark, by_date)
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    # Day 1 of 2017-11-18 (UTC+8) with a day of margin on each side: three of the folders.
    assert "PartitionFilters: [isnotnull(playlens_log_date" in text
    assert "playlens_log_date#" in text and ">= 2017-11-16" in text and "<= 2017-11-19" in text
    assert "playlens_log_date" not in df.columns
    assert len([d for d in os.listdir(os.path.join(by_date, "game_log.parquet")) if d.startswith("playlens_log_date=")]) > 10
