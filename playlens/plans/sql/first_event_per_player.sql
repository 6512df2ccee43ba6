-- Each player's first window row by time, then row id.
SELECT player_uid, time_ms AS first_time_ms, logtype AS first_logtype, day_id AS first_day_id
FROM (SELECT CAST((time_ms - 1510934400000) // 86400000 + 1 AS BIGINT) AS day_id, *,
             row_number() OVER (PARTITION BY player_uid ORDER BY time_ms, log_id, logtype NULLS FIRST) AS rn
      FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000 AND player_uid IS NOT NULL)
WHERE rn = 1
