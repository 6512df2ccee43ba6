-- Rows and players per day and code, with the code's dictionary entry.
WITH c AS (
  SELECT CAST((time_ms - 1510934400000) // 86400000 + 1 AS BIGINT) AS day_id, logtype, CAST(count(*) AS BIGINT) AS n_events,
         CAST(count(DISTINCT player_uid) + max(CASE WHEN player_uid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_players
  FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000 GROUP BY 1, 2)
SELECT c.day_id, c.logtype, c.n_events, c.n_players, t.type_name, t.category
FROM c LEFT JOIN log_types t ON c.logtype = t.logtype
