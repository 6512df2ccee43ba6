-- The windowed log in time order with its 1-based position.
SELECT CAST(row_number() OVER (ORDER BY time_ms, log_id, ingest_ms, player_uid NULLS FIRST, logtype NULLS FIRST,
       server_id NULLS FIRST, match_id NULLS FIRST, client_ver NULLS FIRST, detail NULLS FIRST) AS BIGINT) AS position,
       CAST((time_ms - 1510934400000) // 86400000 + 1 AS BIGINT) AS day_id, *
FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000
