-- Path step, or cancel roll-back depths, of each first-day row under the default path.
WITH d1 AS (SELECT * FROM game_log WHERE time_ms >= 1510934400000 AND time_ms < 1511020800000), ev AS (
  SELECT g.player_uid, g.time_ms, g.log_id, g.logtype,
         CASE WHEN s.cancel_to IS NULL THEN s.step END AS st,
         s.cancel_to AS b, CASE WHEN s.cancel_to IS NOT NULL THEN s.step END AS u
  FROM d1 g LEFT JOIN (VALUES (1, 0, NULL), (2, 1, NULL), (3, 1, NULL), (4, 2, NULL), (5, 2, NULL), (8, 3, NULL), (9, 4, NULL), (6, 4, 1)) s(logtype, step, cancel_to) ON g.logtype = s.logtype)
SELECT log_id AS event_id, logtype AS event_code, CAST(st AS INTEGER) AS step,
       CAST(b AS INTEGER) AS back_to, CAST(u AS INTEGER) AS up_to
FROM ev
