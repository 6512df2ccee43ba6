-- Rows of the first day.
SELECT CAST(count(*) AS BIGINT) AS n_events FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000
