"""Parquet readers for the event log and its companion tables.

The event log is bound by column name, never by position, and its key columns are checked
before any row is read, so a mis-typed or renamed column fails the job up front.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns every job reads from the event log, with the type each must have.
LOG_KEY_COLUMNS = {
    "time_ms": T.LongType(),
    "player_uid": T.LongType(),
    "log_id": T.LongType(),
    "logtype": T.LongType(),
}

# Full stored layout of the event log, in table order.
GAME_LOG_COLUMNS = ["time_ms", "player_uid", "log_id", "logtype", "server_id", "match_id",
                    "ingest_ms", "client_ver", "detail"]


class SchemaError(ValueError):
    """The event log lacks a required column or stores it with the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def check_log_schema(df: DataFrame, required: dict | None = None) -> DataFrame:
    """Fail unless each required column exists under its name with a 64-bit integer type."""
    required = LOG_KEY_COLUMNS if required is None else required
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, "
                            f"expected {dtype.simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))
    return df


def bind_log(df: DataFrame, names: dict | None = None) -> DataFrame:
    """Check the key columns and put the stored columns in their canonical order.

    Columns are found by name; any further columns follow unchanged.  ``names`` maps a
    source's own column names to the canonical ones (for example ``{"time": "time_ms",
    "playerUId": "player_uid"}``) for logs written under other names.
    """
    if names:
        missing = [src for src in names if src not in df.columns]
        if missing:
            raise SchemaError(f"missing column {', '.join(missing)}")
        df = df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])
    check_log_schema(df)
    known = [c for c in GAME_LOG_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in GAME_LOG_COLUMNS]
    return df.select(*known, *rest)


def read_game_log(spark: SparkSession, data_dir: str, names: dict | None = None) -> DataFrame:
    """Scan the event log, checked and bound by name."""
    return bind_log(read_table(spark, data_dir, "game_log"), names)
