-- New accounts per local date (UTC+8), each player on the date of its first marker.
WITH firsts AS (
  SELECT player_uid, min(time_ms) AS first_ms FROM game_log
  WHERE logtype = 2010 AND time_ms IS NOT NULL AND player_uid IS NOT NULL GROUP BY player_uid),
dated AS (
  SELECT CAST(DATE '1970-01-01' + CAST((first_ms + 28800000) // 86400000 AS INTEGER) AS DATE) AS reg_date FROM firsts)
SELECT reg_date, CAST(count(*) AS BIGINT) AS n_new_users FROM dated
WHERE reg_date BETWEEN DATE '2017-11-16' AND DATE '2017-11-30' GROUP BY reg_date
