-- Distinct players of the window, NULL counting as one.
SELECT CAST(count(*) AS BIGINT) AS n_players FROM (SELECT DISTINCT player_uid FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000)
