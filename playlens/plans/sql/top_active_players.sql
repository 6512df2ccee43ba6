-- The ten most active players of the first day, ties kept.
WITH c AS (SELECT player_uid, count(*) AS n FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000 AND player_uid IS NOT NULL GROUP BY player_uid),
r AS (SELECT player_uid, n, rank() OVER (ORDER BY n DESC) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, player_uid, CAST(n AS BIGINT) AS n_events FROM r WHERE rk <= 10
