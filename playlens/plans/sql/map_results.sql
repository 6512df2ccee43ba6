-- Settled matches per local date and map; repeated events count once, as they first arrived.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ingest_ms, time_ms NULLS FIRST, player_uid NULLS FIRST,
    logtype NULLS FIRST, server_id NULLS FIRST, match_id NULLS FIRST, client_ver NULLS FIRST, detail NULLS FIRST) AS copy
  FROM game_log),
r AS (
  SELECT DATE '1970-01-01' + CAST((time_ms + 28800000) // 86400000 AS INT) AS event_date, player_uid,
         CASE WHEN json_valid(detail) THEN detail END AS j
  FROM f WHERE copy = 1 AND logtype = 9 AND time_ms >= 1510761600000 AND time_ms < 1512057600000)
SELECT event_date, j ->> '$.map' AS map, count(*) AS n_results, count(DISTINCT player_uid) AS n_players,
       count(*) FILTER (TRY_CAST(j ->> '$.rank' AS BIGINT) = 1) AS n_wins, avg(TRY_CAST(j ->> '$.kills' AS BIGINT)) AS avg_kills
FROM r GROUP BY ALL
