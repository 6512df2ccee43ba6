-- Players reaching each step of the default path on each of days 1 to 3, each day folded alone.
WITH w AS (SELECT *, (time_ms - 1510934400000) // 86400000 + 1 AS day_id FROM game_log
           WHERE time_ms BETWEEN 1510934400000 AND 1511193600000 AND (time_ms - 1510934400000) // 86400000 + 1 <= 3),
ev AS (
  SELECT g.*, CASE WHEN s.cancel_to IS NULL THEN s.step END AS st,
         s.cancel_to AS b, CASE WHEN s.cancel_to IS NOT NULL THEN s.step END AS u
  FROM w g LEFT JOIN (VALUES (1, 0, NULL), (2, 1, NULL), (3, 1, NULL), (4, 2, NULL), (5, 2, NULL), (8, 3, NULL), (9, 4, NULL), (6, 4, 1)) s(logtype, step, cancel_to) ON g.logtype = s.logtype),
d AS (SELECT day_id, player_uid, coalesce(list_reduce(list({'st': st, 'b': b, 'u': u} ORDER BY time_ms, log_id, logtype) FILTER (WHERE st IS NOT NULL OR b IS NOT NULL),
            lambda acc, x: CASE WHEN acc >= 5 THEN acc
                                WHEN x.b IS NOT NULL THEN CASE WHEN acc % 5 > x.b AND acc % 5 <= x.u THEN acc - acc % 5 + x.b ELSE acc END
                                WHEN acc % 5 = x.st THEN acc + 1 ELSE acc END, 0), 0) AS depth FROM ev GROUP BY day_id, player_uid)
SELECT CAST(day_id AS BIGINT) AS day_id, CAST(k AS INTEGER) AS step, CAST(count(*) FILTER (WHERE depth > k) AS BIGINT) AS n_players
FROM d, range(5) r(k) GROUP BY day_id, k
