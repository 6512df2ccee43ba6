-- New-account markers of the first day.
SELECT CAST(1 AS BIGINT) AS day_id, * FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000 AND logtype = 2010
