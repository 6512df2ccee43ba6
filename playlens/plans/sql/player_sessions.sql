-- Sessions of every player: a pause of more than 30 minutes starts a new one.
WITH e AS (
  SELECT player_uid, time_ms, log_id,
         lag(time_ms) OVER (PARTITION BY player_uid ORDER BY time_ms) AS before
  FROM game_log WHERE player_uid IS NOT NULL AND time_ms IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR time_ms - before > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY player_uid ORDER BY time_ms) AS n
  FROM e)
SELECT player_uid, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(DISTINCT log_id) AS n_events
FROM s GROUP BY player_uid, n
