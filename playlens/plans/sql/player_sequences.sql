-- Each first-day player's codes in time order, then row id; NULL codes kept.
SELECT player_uid, CAST(count(*) AS BIGINT) AS n_events,
       list(logtype ORDER BY time_ms, log_id, logtype NULLS FIRST) AS codes
FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000 GROUP BY player_uid
