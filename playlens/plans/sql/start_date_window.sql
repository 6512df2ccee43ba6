-- Validity and UTC+8 window bounds of each well-formed startDate argument.
WITH a AS (
  SELECT run_id,
         list_filter(list_transform(args, lambda x: {'k': string_split(x, '=')[1], 'v': string_split(x, '=')[2],
                                    'ok': len(string_split(x, '=')) = 2 AND string_split(x, '=')[2] <> ''}),
                     lambda e: e.ok AND e.k = 'startDate')[-1].v AS start_date
  FROM launch_args),
d AS (
  SELECT run_id, start_date,
         coalesce(regexp_full_match(start_date, '[0-9]{8}') AND NOT starts_with(start_date, '0000')
                  AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date, false) AS ok
  FROM a WHERE start_date IS NOT NULL),
b AS (SELECT *, CASE WHEN ok THEN CAST(strptime(start_date, '%Y%m%d') AS DATE) END AS day FROM d)
SELECT run_id, start_date, ok,
       CAST(epoch_ms(CAST(day AS TIMESTAMP)) - 28800000 AS BIGINT) AS start_ms,
       CAST(epoch_ms(CAST(day + 1 AS TIMESTAMP)) - 28800000 AS BIGINT) AS next_day_ms,
       CAST(epoch_ms(CAST(day + 3 AS TIMESTAMP)) - 28800000 AS BIGINT) AS end_ms
FROM b
