-- Report lines of the first-day reach vectors in segments of 10000 players by id, one line per field.
WITH d1 AS (SELECT * FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000),
ev AS (
  SELECT g.player_uid, g.time_ms, g.log_id, g.logtype,
         CASE WHEN s.cancel_to IS NULL THEN s.step END AS st,
         s.cancel_to AS b, CASE WHEN s.cancel_to IS NOT NULL THEN s.step END AS u
  FROM d1 g LEFT JOIN (VALUES (1, 0, NULL), (2, 1, NULL), (3, 1, NULL), (4, 2, NULL), (5, 2, NULL), (8, 3, NULL), (9, 4, NULL), (6, 4, 1)) s(logtype, step, cancel_to) ON g.logtype = s.logtype),
s AS (SELECT player_uid, coalesce(list_reduce(list({'st': st, 'b': b, 'u': u} ORDER BY time_ms, log_id, logtype) FILTER (WHERE st IS NOT NULL OR b IS NOT NULL),
            lambda acc, x: CASE WHEN acc >= 5 THEN acc
                                WHEN x.b IS NOT NULL THEN CASE WHEN acc % 5 > x.b AND acc % 5 <= x.u THEN acc - acc % 5 + x.b ELSE acc END
                                WHEN acc % 5 = x.st THEN acc + 1 ELSE acc END, 0), 0) AS state
      FROM ev GROUP BY player_uid),
r AS (SELECT player_uid,
             '"[' || array_to_string(list_transform(range(50), lambda i: CASE WHEN i % 10 < CASE WHEN i // 10 < state // 5 THEN 5 WHEN i // 10 = state // 5 THEN state % 5 ELSE 0 END THEN 1 ELSE 0 END), ',') || ']"' AS reach
      FROM s),
n AS (SELECT *, row_number() OVER (ORDER BY player_uid NULLS FIRST) - 1 AS i FROM r)
SELECT 0 AS field_pos, 'player_uid' AS field, CAST(i // 10000 AS INTEGER) AS segment,
       string_agg(coalesce(CAST(player_uid AS VARCHAR), ''), ',' ORDER BY i) AS cells FROM n GROUP BY ALL
UNION ALL
SELECT 1, 'reach', CAST(i // 10000 AS INTEGER), string_agg(reach, ',' ORDER BY i) FROM n GROUP BY ALL
