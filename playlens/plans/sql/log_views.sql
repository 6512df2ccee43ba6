-- Row counts of the daily job's three views over the window.
SELECT 'log3' AS view_name, CAST(count(*) AS BIGINT) AS n_rows FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000
UNION ALL
SELECT 'new_user', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT player_uid FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000 AND logtype = 2010)
UNION ALL
SELECT 'players', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT player_uid FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000)
