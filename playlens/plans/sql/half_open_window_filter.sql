-- Rows of the same window with its end excluded.
SELECT * FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511193600000
