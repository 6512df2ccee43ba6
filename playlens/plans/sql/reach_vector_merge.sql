-- Slot-wise sums of each player's daily reach vectors over days 1 to 3 of the window.
WITH d1 AS (SELECT *, (time_ms - 1510934400000) // 86400000 + 1 AS day_id
            FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000
              AND (time_ms - 1510934400000) // 86400000 + 1 <= 3),
ev AS (
  SELECT g.player_uid, g.day_id, g.time_ms, g.log_id, g.logtype,
         CASE WHEN s.cancel_to IS NULL THEN s.step END AS st,
         s.cancel_to AS b, CASE WHEN s.cancel_to IS NOT NULL THEN s.step END AS u
  FROM d1 g LEFT JOIN (VALUES (1, 0, NULL), (2, 1, NULL), (3, 1, NULL), (4, 2, NULL), (5, 2, NULL), (8, 3, NULL), (9, 4, NULL), (6, 4, 1)) s(logtype, step, cancel_to) ON g.logtype = s.logtype),
s AS (SELECT player_uid, day_id, coalesce(list_reduce(list({'st': st, 'b': b, 'u': u} ORDER BY time_ms, log_id, logtype) FILTER (WHERE st IS NOT NULL OR b IS NOT NULL),
            lambda acc, x: CASE WHEN acc >= 5 THEN acc
                                WHEN x.b IS NOT NULL THEN CASE WHEN acc % 5 > x.b AND acc % 5 <= x.u THEN acc - acc % 5 + x.b ELSE acc END
                                WHEN acc % 5 = x.st THEN acc + 1 ELSE acc END, 0), 0) AS state FROM ev GROUP BY player_uid, day_id),
slots AS (SELECT player_uid, i, sum(CASE WHEN i % 10 < CASE WHEN i // 10 < state // 5 THEN 5 WHEN i // 10 = state // 5 THEN state % 5 ELSE 0 END THEN 1 ELSE 0 END) AS v
          FROM s, range(50) r(i) GROUP BY player_uid, i)
SELECT player_uid, '[' || array_to_string(list(v ORDER BY i), ',') || ']' AS reach FROM slots GROUP BY player_uid
