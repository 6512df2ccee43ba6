-- 24-hour day number of each window row.
SELECT log_id, time_ms, CAST((time_ms - 1510934400000) // 86400000 + 1 AS BIGINT) AS day_id FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000
