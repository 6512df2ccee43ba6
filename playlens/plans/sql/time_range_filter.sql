-- Rows of the window 2017-11-18 00:00 to 2017-11-21 00:00 (UTC+8), both ends included.
SELECT * FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000
