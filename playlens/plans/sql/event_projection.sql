-- Player, time and code of each first-day row.
SELECT player_uid, time_ms, logtype FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000
