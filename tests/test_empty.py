"""An empty window gives empty results or zero counts, never an error."""

from pyspark.sql import functions as F

from playlens.operators import audience, game_path, quality, report, sequences, timeline
from playlens.operators.ordering import with_position
from playlens.operators.quantiles import exact_quantile

LOG = ("time_ms bigint, player_uid bigint, log_id bigint, logtype bigint, server_id int, match_id bigint, "
       "ingest_ms bigint, client_ver string, detail string")


def test_empty_inputs(spark):
    log = spark.createDataFrame([], LOG)
    window = timeline.Window.for_date("20171118", "Asia/Shanghai")
    rows = timeline.windowed_log(log, window)
    assert with_position(rows, ["time_ms"]).count() == 0
    assert sequences.order_by_sequence(rows).count() == 0
    assert sequences.player_sequences(rows).count() == 0
    assert exact_quantile(rows, ["day_id"], "time_ms", 0.5).count() == 0
    assert quality.dedup_log(log).count() == 0
    assert audience.count_players(rows).collect()[0].n_players == 0
    assert audience.count_rows(rows).collect()[0].n_events == 0
    assert audience.top_active_players(rows).count() == 0
    retention = audience.new_user_retention(rows).collect()
    assert [(r.day_id, r.cohort_size, r.n_retained, r.retention) for r in retention] == \
        [(1, 0, 0, None), (2, 0, 0, None), (3, 0, 0, None)]
    assert report.transpose_report(game_path.reach_vectors(rows, game_path.PathSpec.default()),
                                   ["player_uid"]).count() == 0
    spec = game_path.PathSpec.default(max_games=5)
    assert game_path.game_depths(rows, spec).count() == 0
    assert game_path.merge_reach_vectors(game_path.reach_vectors(rows, spec)).count() == 0
