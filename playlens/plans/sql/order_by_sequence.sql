-- Players ordered by their first-day lists of (time, row id, code), then by id, NULL first.
WITH l AS (
  SELECT player_uid,
         list([time_ms, log_id, CASE WHEN logtype IS NULL THEN 0 ELSE 1 END, coalesce(logtype, 0)]
              ORDER BY time_ms, log_id, logtype NULLS FIRST) AS events
  FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000 GROUP BY player_uid)
SELECT CAST(row_number() OVER (ORDER BY events, player_uid NULLS FIRST) AS BIGINT) AS position, player_uid FROM l
