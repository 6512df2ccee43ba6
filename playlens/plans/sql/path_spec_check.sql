-- Each path definition: size, usability and the first reason it is unusable.
WITH per AS (
  SELECT funnel_id, count(*) AS n_codes, count(DISTINCT logtype) AS n_distinct,
         count(DISTINCT CASE WHEN cancel_to IS NULL THEN step END) AS n_steps,
         min(CASE WHEN cancel_to IS NULL THEN step END) AS lo, max(CASE WHEN cancel_to IS NULL THEN step END) AS hi,
         max(CASE WHEN cancel_to IS NOT NULL AND NOT (cancel_to >= 0 AND cancel_to < step) THEN 1 ELSE 0 END) AS bad_cancel
  FROM funnel_specs GROUP BY funnel_id),
r AS (
  SELECT *, CASE WHEN n_distinct < n_codes THEN 'an event code is used twice'
                 WHEN bad_cancel = 1 THEN 'a cancel code does not roll back below the depth it undoes'
                 WHEN n_steps = 0 THEN 'no step codes'
                 WHEN lo <> 0 OR hi <> n_steps - 1 THEN 'steps are not numbered 0, 1, ... without gaps'
                 WHEN n_steps > 10 THEN 'more steps than slots per game'
                 WHEN n_codes > 1000 THEN 'more than 1000 codes' END AS reason
  FROM per)
SELECT funnel_id, CAST(n_codes AS BIGINT) AS n_codes, CAST(n_steps AS BIGINT) AS n_steps,
       reason IS NULL AS valid, reason
FROM r
