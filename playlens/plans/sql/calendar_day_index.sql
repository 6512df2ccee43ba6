-- Local calendar day (UTC+8, no clock changes) beside the 24-hour bucket.
SELECT log_id, time_ms,
       CAST(date_diff('day', DATE '2017-11-18',
            CAST(DATE '1970-01-01' + CAST((time_ms + 28800000) // 86400000 AS INTEGER) AS DATE)) + 1 AS BIGINT) AS day_id,
       CAST((time_ms - 1510934400000) // 86400000 + 1 AS BIGINT) AS bucket_id
FROM game_log WHERE time_ms BETWEEN 1510934400000 AND 1511193600000
