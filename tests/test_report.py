"""Transposed report lines and CSV round trips, including GB2312 text."""

import os

from playlens.operators import report


def test_transpose_lines(spark):
    df = spark.createDataFrame([(10, "玩家", 1), (9, "b", 2)], "p bigint, n string, d bigint")
    lines = {r.field_pos: r.line for r in report.report_lines(report.transpose_report(df, ["p"])).collect()}
    assert lines == {0: "p,9,10", 1: "n,b,玩家", 2: "d,2,1"}


def test_transpose_quotes_and_segments(spark):
    rows = [(i, f'v,"{i}"' if i % 3 == 0 else None, [i, 0]) for i in range(25)]
    df = spark.createDataFrame(rows, "p bigint, s string, a array<bigint>")
    segments = report.transpose_report(df, ["p"], segment_size=4)
    assert {(r.field, r.segment): r.cells.count(",") for r in segments.collect() if r.field == "p"} == {("p", i): 3 if i < 6 else 0 for i in range(7)}
    lines = {r.field: r.line for r in report.report_lines(segments).collect()}
    assert lines["p"] == "p," + ",".join(str(i) for i in range(25))
    assert lines["a"].startswith('a,"[0,0]","[1,0]"')
    cells = lines["s"].split(",", 1)[1]
    assert cells.startswith('"v,""0""",,,"v,""3"""')


def test_csv_round_trip_in_gb2312(spark, scratch):
    # Invented rows with separators, quotes and Chinese text.
    rows = [(1, [1, 0, 1], "玩家, 一"), (2, [0], 'say "hi"'), (None, [], None)]
    df = spark.createDataFrame(rows, "player_uid bigint, reach array<bigint>, note string")
    path = report.write_csv_report(df, os.path.join(scratch, "r.csv"), "GB2312")
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "玩家".encode("gb2312") in raw and bytes.fromhex("cde6bcd2") in raw
    back = report.read_csv_report(spark, path, "player_uid bigint, reach string, note string", "GB2312")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(1, "[1,0,1]", "玩家, 一"), (2, "[0]", 'say "hi"'), (None, "[]", None)], key=str)
    assert spark.conf.get("spark.sql.legacy.javaCharsets", None) in (None, "false")


def test_transposed_file(spark, scratch):
    df = spark.createDataFrame([(9, "b"), (10, "玩家")], "p bigint, n string")
    path = report.write_transposed_report(report.transpose_report(df, ["p"]), os.path.join(scratch, "t"), "GB2312")
    text = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path))
                    if f.startswith("part-")).decode("gb2312")
    assert text.splitlines() == ["p,9,10", "n,b,玩家"]
