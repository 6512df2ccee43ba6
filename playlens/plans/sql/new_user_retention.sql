-- Of the first day's new users, how many have a row on each day of the window.
WITH w AS (SELECT CAST((time_ms - 1510934400000) // 86400000 + 1 AS BIGINT) AS day_id, player_uid, logtype FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000),
cohort AS (SELECT DISTINCT player_uid FROM w WHERE day_id = 1 AND logtype = 2010 AND player_uid IS NOT NULL),
days AS (SELECT CAST(d AS BIGINT) AS day_id FROM range(1, 4) t(d)),
seen AS (SELECT DISTINCT w.day_id, w.player_uid FROM w JOIN cohort USING (player_uid))
SELECT days.day_id, (SELECT CAST(count(*) AS BIGINT) FROM cohort) AS cohort_size,
       CAST(count(seen.player_uid) AS BIGINT) AS n_retained,
       CASE WHEN (SELECT count(*) FROM cohort) > 0
            THEN count(seen.player_uid) / (SELECT count(*) FROM cohort) END AS retention
FROM days LEFT JOIN seen USING (day_id) GROUP BY days.day_id
