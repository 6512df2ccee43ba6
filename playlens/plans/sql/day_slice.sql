-- All columns of the window's first day, day number first.
SELECT CAST(1 AS BIGINT) AS day_id, * FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000
