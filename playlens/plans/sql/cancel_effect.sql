-- First-day players of the default path, and how many end at another depth because of cancels.
WITH d1 AS (SELECT * FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000), ev AS (
  SELECT g.player_uid, g.time_ms, g.log_id, g.logtype,
         CASE WHEN s.cancel_to IS NULL THEN s.step END AS st,
         s.cancel_to AS b, CASE WHEN s.cancel_to IS NOT NULL THEN s.step END AS u
  FROM d1 g LEFT JOIN (VALUES (1, 0, NULL), (2, 1, NULL), (3, 1, NULL), (4, 2, NULL), (5, 2, NULL), (8, 3, NULL), (9, 4, NULL), (6, 4, 1)) s(logtype, step, cancel_to) ON g.logtype = s.logtype)
, d AS (SELECT player_uid, coalesce(list_reduce(list({'st': st, 'b': b, 'u': u} ORDER BY time_ms, log_id, logtype) FILTER (WHERE st IS NOT NULL OR b IS NOT NULL),
            lambda acc, x: CASE WHEN acc >= 5 THEN acc
                                WHEN x.b IS NOT NULL THEN CASE WHEN acc % 5 > x.b AND acc % 5 <= x.u THEN acc - acc % 5 + x.b ELSE acc END
                                WHEN acc % 5 = x.st THEN acc + 1 ELSE acc END, 0), 0) AS depth, coalesce(list_reduce(list({'st': st} ORDER BY time_ms, log_id, logtype) FILTER (WHERE st IS NOT NULL),
            lambda acc, x: CASE WHEN acc >= 5 THEN acc WHEN acc % 5 = x.st THEN acc + 1 ELSE acc END, 0), 0) AS plain FROM ev GROUP BY player_uid)
SELECT CAST(count(*) AS BIGINT) AS n_players, CAST(count(*) FILTER (WHERE depth <> plain) AS BIGINT) AS n_changed FROM d
