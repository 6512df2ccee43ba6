"""Reports: the transposed result table and CSV files written by the executors.

The transposed report has one line per field: the field name, then that field's value in
every result row, in the rows' order.  Cells are numbered by a distributed sort and joined in
numbered segments of at most ``segment_size`` cells, so no row grows with the result.  Only a file
of whole lines needs the segments of a field in one place; for large results, write the
row-oriented CSV.

CSV files are written by the executors (one part file per task) in any Java charset;
GB2312 needs ``spark.sql.legacy.javaCharsets``, which is switched on only around the read or
write that needs it.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.path_steps import array_text
from playlens.operators.ordering import with_position
from playlens.session import shared_dir, stored

SEGMENT_SIZE = 10_000
_STANDARD_CHARSETS = {"UTF-8", "UTF8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32"}


def csv_cell(value: Column) -> Column:
    """A value as one CSV cell: quoted when it holds a comma, quote or line break."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def as_text_columns(df: DataFrame) -> DataFrame:
    """Arrays rendered as ``[a,b,...]`` so that CSV writers accept them."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        cols.append(array_text(c).alias(field.name) if isinstance(field.dataType, T.ArrayType) else c)
    return df.select(*cols)


def transpose_report(df: DataFrame, order: list[str], segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """The report's lines in segments: ``field_pos``, ``field``, ``segment`` from 0 and its ``cells``.

    The cells of a field, segment by segment, are the field's value in every row of ``df`` by ``order``.
    """
    # Stored, as numbering reads the rows more than once.
    numbered = with_position(stored(df, "report-rows"), order, "_row", leading=1)
    fields = as_text_columns(numbered.select("_row", *df.columns))
    cells = fields.select("_row", F.posexplode(F.array(*[F.struct(F.lit(name).alias("field"), csv_cell(F.col(name)).alias("cell")) for name in df.columns]))
                          .alias("field_pos", "c"))
    segment = F.floor((F.col("_row") - 1) / F.lit(segment_size)).cast("int").alias("segment")
    gathered = cells.groupBy("field_pos", F.col("c.field").alias("field"), segment).agg(F.sort_array(F.collect_list(F.struct("_row", "c.cell"))).alias("held"))
    return gathered.select("field_pos", "field", "segment", F.array_join(F.transform("held", lambda h: h["cell"]), ",").alias("cells"))


def report_lines(segments: DataFrame) -> DataFrame:
    """The segments of each field joined to one ``line``, which must fit in a row."""
    parts = F.sort_array(F.collect_list(F.struct("segment", "cells")))
    lines = segments.groupBy("field_pos", "field").agg(parts.alias("parts"))
    return lines.select("field_pos", "field", F.concat_ws(",", csv_cell(F.col("field")), F.array_join(F.transform("parts", lambda p: p["cells"]), ",")).alias("line"))


@contextlib.contextmanager
def charset_enabled(spark: SparkSession, encoding: str):
    """Allow a legacy Java charset for the duration of a read or write."""
    key = "spark.sql.legacy.javaCharsets"
    if encoding.upper() in _STANDARD_CHARSETS:
        yield
        return
    old = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_csv_report(df: DataFrame, path: str, encoding: str = "UTF-8") -> str:
    """Write a result as CSV with a header, one part file per task; returns ``path``."""
    text = as_text_columns(df)
    with charset_enabled(df.sparkSession, encoding):
        (text.write.mode("errorifexists").option("header", True).option("encoding", encoding)
         .option("emptyValue", "").csv(path))
    return path


def write_transposed_report(segments: DataFrame, path: str, encoding: str = "UTF-8") -> str:
    """Write the segments of ``transpose_report`` as CSV, one whole line per field, in field order."""
    ordered = report_lines(segments).orderBy("field_pos").select("line")
    with charset_enabled(segments.sparkSession, encoding):
        (ordered.write.mode("errorifexists").option("quote", "").option("escape", "")
         .option("sep", "\u0001").option("encoding", encoding).csv(path))
    return path


def read_csv_report(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV report written by ``write_csv_report``."""
    shared_dir(spark)
    with charset_enabled(spark, encoding):
        df = spark.read.option("header", True).option("encoding", encoding).schema(schema).csv(path)
        # Parsing happens when the frame runs, so the charset must stay enabled: keep the
        # rows by checkpointing them.
        return df.checkpoint(eager=True)
