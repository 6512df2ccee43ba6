-- Players with a new-account marker on the first day.
SELECT DISTINCT player_uid FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000 AND logtype = 2010
