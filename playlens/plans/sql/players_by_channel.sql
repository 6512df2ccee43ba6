-- Registrations per local date (UTC+8) and normalised channel.
WITH p AS (
  SELECT CAST(DATE '1970-01-01' + CAST((register_ms + 28800000) // 86400000 AS INTEGER) AS DATE) AS reg_date,
         lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS ch
  FROM players
  WHERE register_ms IS NOT NULL AND register_ms >= 1510761600000 AND register_ms < 1512057600000)
SELECT reg_date, CASE WHEN ch IS NULL OR ch = '' THEN 'unknown' ELSE ch END AS channel,
       CAST(count(*) AS BIGINT) AS n_players
FROM p GROUP BY 1, 2
