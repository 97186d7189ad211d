SELECT DISTINCT punch_id, employee_id, store_id, punch_date, punch_time, company_id, punch_day
FROM (SELECT *, CASE WHEN regexp_matches(punch_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(punch_date, '-', 1) AS INTEGER), CAST(split_part(punch_date, '-', 2) AS INTEGER), CAST(split_part(punch_date, '-', 3) AS INTEGER)) AS DATE) END AS punch_day FROM punches WHERE company_id = 21)
WHERE punch_day >= date_trunc('month', CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE)) AND punch_day < CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE)
