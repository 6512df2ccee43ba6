-- Players of the log missing from the registry.
SELECT player_uid, CAST(count(*) AS BIGINT) AS n_events, min(time_ms) AS first_time_ms
FROM game_log
WHERE player_uid IS NOT NULL
  AND player_uid NOT IN (SELECT player_uid FROM players WHERE player_uid IS NOT NULL)
GROUP BY player_uid
