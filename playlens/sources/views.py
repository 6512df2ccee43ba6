"""Named relations for SQL users: the windowed log, the start day's new users and the
window's players.

Views are replaced, never created twice, so a second run in one session works.  They are
lazy: each SQL statement over them is planned together with the scan, so filters and column
pruning still reach the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import audience, timeline

LOG_VIEW = "log3"
NEW_USER_VIEW = "new_user"
PLAYER_VIEW = "players"


def publish_window_views(log: DataFrame, window: timeline.Window, log_view: str = LOG_VIEW,
                         new_user_view: str = NEW_USER_VIEW, player_view: str = PLAYER_VIEW) -> list[str]:
    """Register the three relations under their names and return the names."""
    windowed = timeline.windowed_log(log, window)
    windowed.createOrReplaceTempView(log_view)
    audience.new_users(windowed.where(F.col("day_id") == 1)).createOrReplaceTempView(new_user_view)
    audience.distinct_players(windowed).createOrReplaceTempView(player_view)
    return [log_view, new_user_view, player_view]


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and row count, computed by SQL over the views."""
    parts = [f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS n_rows FROM `{name}`" for name in names]
    return spark.sql(" UNION ALL ".join(parts))
