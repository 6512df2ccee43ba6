-- Options and validity of each requested run.
WITH a AS (
  SELECT run_id, args,
         list_transform(args, lambda x: {'k': string_split(x, '=')[1], 'v': string_split(x, '=')[2],
                                          'ok': len(string_split(x, '=')) = 2 AND string_split(x, '=')[2] <> ''}) AS p
  FROM launch_args),
o AS (
  SELECT run_id, args, p,
         list_filter(p, lambda e: e.ok AND e.k = 'startDate')[-1].v AS start_date,
         list_filter(p, lambda e: e.ok AND e.k = 'outputPath')[-1].v AS output_path,
         list_filter(p, lambda e: e.ok AND e.k = 'outputName')[-1].v AS output_name,
         list_filter(p, lambda e: e.ok AND e.k = 'dbName')[-1].v AS db_name
  FROM a)
SELECT run_id, start_date, output_path, output_name, db_name,
       coalesce(len(args) > 0 AND list_bool_and(list_transform(p, lambda e: e.ok))
                AND regexp_full_match(start_date, '[0-9]{8}') AND NOT starts_with(start_date, '0000')
                AND strftime(try_strptime(start_date, '%Y%m%d'), '%Y%m%d') = start_date, false) AS valid
FROM o
