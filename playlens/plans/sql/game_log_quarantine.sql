-- Rows the analysis cannot use, with the first failed check.
SELECT * FROM (
  SELECT *, CASE WHEN time_ms IS NULL THEN 'null_time' WHEN player_uid IS NULL THEN 'null_player'
                 WHEN logtype IS NULL THEN 'null_code' WHEN time_ms > ingest_ms THEN 'after_arrival' END AS reason
  FROM game_log)
WHERE reason IS NOT NULL
