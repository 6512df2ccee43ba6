-- Arrival lag per local event date (UTC+8), each log_id at its first arrival.
WITH r AS (
  SELECT log_id, time_ms, ingest_ms,
         row_number() OVER (PARTITION BY log_id ORDER BY ingest_ms, time_ms) AS rn
  FROM game_log WHERE time_ms IS NOT NULL AND time_ms >= 1510761600000 AND time_ms < 1512057600000),
l AS (
  SELECT CAST(DATE '1970-01-01' + CAST((time_ms + 28800000) // 86400000 AS INTEGER) AS DATE) AS event_date,
         ingest_ms - time_ms AS lag FROM r WHERE rn = 1),
ranked AS (
  SELECT event_date, lag, row_number() OVER (PARTITION BY event_date ORDER BY lag) AS k,
         count(*) OVER (PARTITION BY event_date) AS n FROM l)
SELECT event_date, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE lag > 3600000) AS BIGINT) AS n_late_1h,
       CAST(count(*) FILTER (WHERE lag > 86400000) AS BIGINT) AS n_late_1d,
       max(lag) AS max_lag_ms,
       max(CASE WHEN k = CAST(ceil(n * CAST(0.99 AS DECIMAL(20, 10))) AS BIGINT) THEN lag END) AS p99_lag_ms
FROM ranked GROUP BY event_date
