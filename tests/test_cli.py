"""The command-line job: refused runs and a written report."""

import os

from playlens.__main__ import main
from conftest import data_dir


def test_invalid_run_refused(spark, scratch, capsys):
    assert main(["startDate=20171332", f"outputPath={scratch}"]) == 2
    assert "not a real yyyyMMdd date" in capsys.readouterr().err
    assert main(["startDate=20171118"]) == 2
    assert main([]) == 2
    assert os.listdir(scratch) == []


def test_valid_run_writes_report(spark, scratch, capsys):
    args = ["startDate=20171118", f"outputPath={scratch}", "outputName=r.csv", f"dataDir={data_dir('sf0.001')}",
            "tz=Asia/Shanghai"]
    assert main(args) == 0
    out = os.path.join(scratch, "r.csv")
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out))
                   if f.startswith("part-"))
    assert text.splitlines()[0] == "player_uid,reach" and len(text.splitlines()) > 2
    assert main([*args[:2], "outputName=lines.csv", *args[3:], "layout=transposed"]) == 0
    out = os.path.join(scratch, "lines.csv")
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert [line.split(",")[0] for line in text.splitlines()] == ["player_uid", "reach"]


def test_run_from_catalog_database(spark, scratch, capsys):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cli_db LOCATION '{scratch}/cli_db.db'")
    spark.sql("DROP TABLE IF EXISTS cli_db.game_log")
    spark.catalog.createTable("cli_db.game_log", path=os.path.join(data_dir("sf0.001"), "game_log.parquet"),
                              source="parquet")
    out = os.path.join(scratch, "reports")
    assert main(["startDate=20171118", f"outputPath={out}", "outputName=r.csv", "dbName=cli_db",
                 "tz=Asia/Shanghai"]) == 0
    printed = capsys.readouterr().out
    assert "first-day events: " in printed and os.path.exists(os.path.join(out, "r.csv", "_SUCCESS"))
