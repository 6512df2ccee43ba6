"""playlens: event-log and path analytics for game telemetry on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's own
functions, so Catalyst prunes columns, pushes the time range into the scan and plans the
shuffles.  ``playlens.plans.queries`` wires the operators into named reports that read a
folder of Parquet tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
