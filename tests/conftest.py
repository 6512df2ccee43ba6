import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["game_log", "players", "log_types", "funnel_specs", "launch_args"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="playlens-test-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    cons = {}

    def connect(name: str):
        if name not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(name)}/{t}.parquet')")
            cons[name] = con
        return cons[name]
    return connect


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="playlens-run-")
