-- Most players online in one millisecond of each local date, and the first such millisecond.
WITH e AS (
  SELECT player_uid, time_ms, lag(time_ms) OVER (PARTITION BY player_uid ORDER BY time_ms) AS before
  FROM game_log WHERE player_uid IS NOT NULL AND time_ms IS NOT NULL),
n AS (
  SELECT *, sum(CASE WHEN before IS NULL OR time_ms - before > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY player_uid ORDER BY time_ms) AS n
  FROM e),
s AS (SELECT min(time_ms) AS a, max(time_ms) AS b FROM n GROUP BY player_uid, n),
d AS (
  SELECT DATE '2017-11-16' + CAST(i AS INT) AS event_date, 1510761600000 + i * 86400000 AS lo, 1510761600000 + (i + 1) * 86400000 AS hi
  FROM range(15) r(i)),
c AS (
  SELECT event_date, greatest(a, lo) AS ms, 1 AS change FROM s JOIN d ON a < hi AND b >= lo
  UNION ALL
  SELECT event_date, b + 1, -1 FROM s JOIN d ON a < hi AND b >= lo AND b + 1 < hi),
o AS (
  SELECT event_date, ms, sum(sum(change)) OVER (PARTITION BY event_date ORDER BY ms) AS online
  FROM c GROUP BY event_date, ms)
SELECT event_date, CAST(max(online) AS BIGINT) AS peak_players, arg_min(ms, (-online, ms)) AS peak_ms
FROM o GROUP BY event_date
