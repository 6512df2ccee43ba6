-- First-day depth of every player under every usable path, one game each.
WITH per AS (
  SELECT funnel_id, count(*) AS n_codes, count(DISTINCT logtype) AS n_distinct,
         count(DISTINCT CASE WHEN cancel_to IS NULL THEN step END) AS n_steps,
         min(CASE WHEN cancel_to IS NULL THEN step END) AS lo, max(CASE WHEN cancel_to IS NULL THEN step END) AS hi,
         max(CASE WHEN cancel_to IS NOT NULL AND NOT (cancel_to >= 0 AND cancel_to < step) THEN 1 ELSE 0 END) AS bad_cancel
  FROM funnel_specs GROUP BY funnel_id),
valid AS (
  SELECT funnel_id, n_steps FROM per
  WHERE n_distinct = n_codes AND bad_cancel = 0 AND n_steps > 0 AND lo = 0 AND hi = n_steps - 1 AND n_steps <= 10 AND n_codes <= 1000),
d1 AS (SELECT * FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000),
players AS (SELECT DISTINCT player_uid FROM d1),
ev AS (
  SELECT v.funnel_id, v.n_steps AS n, g.player_uid, g.time_ms, g.log_id, g.logtype,
         CASE WHEN s.cancel_to IS NULL THEN s.step END AS st,
         s.cancel_to AS b, CASE WHEN s.cancel_to IS NOT NULL THEN s.step END AS u
  FROM d1 g JOIN funnel_specs s ON g.logtype = s.logtype JOIN valid v ON v.funnel_id = s.funnel_id),
st AS (
  SELECT funnel_id, player_uid,
         list_reduce(list({'st': st, 'b': b, 'u': u, 'n': n} ORDER BY time_ms, log_id, logtype),
            lambda acc, x: CASE WHEN acc >= x.n THEN acc
                                WHEN x.b IS NOT NULL THEN CASE WHEN acc % x.n > x.b AND acc % x.n <= x.u THEN acc - acc % x.n + x.b ELSE acc END
                                WHEN acc % x.n = x.st THEN acc + 1 ELSE acc END, 0) AS depth
  FROM ev GROUP BY funnel_id, player_uid)
SELECT v.funnel_id, p.player_uid, CAST(coalesce(st.depth, 0) AS INTEGER) AS depth
FROM valid v CROSS JOIN players p
LEFT JOIN st ON st.funnel_id = v.funnel_id AND st.player_uid IS NOT DISTINCT FROM p.player_uid
