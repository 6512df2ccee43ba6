"""Reading the event log from a named database.

Two kinds of database are supported:

* a namespace of Spark's catalog, whose tables Spark scans in parallel file splits;
* a relational database over JDBC, read in parallel ranges of the time column.

For JDBC the ranges are explicit predicates, so that every row is read exactly once:
rows with a NULL time, rows before the first range, ``num_splits`` half-open ranges, and
rows at or after the last bound.  Spark's ``lowerBound``/``upperBound`` partitioning has the
same property, but stating the predicates makes the NULL and edge rows visible and testable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.sources.tables import bind_log


class MissingSourceError(LookupError):
    """The named database or its event table does not exist."""


def range_predicates(column: str, lower: int, upper: int, num_splits: int) -> list[str]:
    """SQL predicates that split a table by ranges of an integer column, covering every row once."""
    if num_splits < 1 or upper <= lower:
        raise ValueError("need at least one split and upper > lower")
    step = -(-(upper - lower) // num_splits)
    bounds = [lower + i * step for i in range(num_splits)] + [upper]
    bounds = sorted(set(min(b, upper) for b in bounds))
    preds = [f"{column} IS NULL", f"{column} < {bounds[0]}"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_catalog_log(spark: SparkSession, db_name: str, table: str = "game_log") -> DataFrame:
    """The event table of a catalog namespace, checked and bound by name."""
    if not spark.catalog.databaseExists(db_name):
        raise MissingSourceError(f"database {db_name!r} does not exist")
    if not spark.catalog.tableExists(f"`{db_name}`.`{table}`"):
        raise MissingSourceError(f"table {table!r} does not exist in database {db_name!r}")
    return bind_log(spark.table(f"`{db_name}`.`{table}`"))


def read_jdbc_log(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                  num_splits: int, column: str = "time_ms", properties: dict | None = None) -> DataFrame:
    """The event table of a JDBC database, read in ``num_splits + 3`` parallel ranges."""
    preds = range_predicates(column, lower, upper, num_splits)
    return bind_log(spark.read.jdbc(url, table, predicates=preds, properties=properties or {}))
