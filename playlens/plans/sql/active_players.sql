-- Distinct players of the window, NULL as one.
SELECT DISTINCT player_uid FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000
