-- Players whose new-account marker and registration disagree, with the first issue that applies.
WITH m AS (
  SELECT player_uid, min(time_ms) AS first_marker_ms FROM game_log
  WHERE logtype = 2010 AND player_uid IS NOT NULL AND time_ms IS NOT NULL GROUP BY player_uid)
SELECT * FROM (
  SELECT coalesce(p.player_uid, m.player_uid) AS player_uid,
         CASE WHEN m.player_uid IS NULL AND register_ms >= 1510761600000 AND register_ms < 1512057600000 THEN 'no_marker'
              WHEN m.player_uid IS NULL THEN NULL
              WHEN p.player_uid IS NULL THEN 'not_in_registry'
              WHEN register_ms IS NULL THEN 'no_register_time'
              WHEN register_ms <> first_marker_ms THEN 'time_differs' END AS issue,
         register_ms, first_marker_ms
  FROM players p FULL JOIN m ON p.player_uid = m.player_uid)
WHERE issue IS NOT NULL
