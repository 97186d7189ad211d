WITH s AS (
  SELECT DISTINCT shift_id, employee_id, coalesce(tolerance_minutes, 0) AS tol,
    CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(printf('%04d-%02d-%02d', split_part(end_date, '-', 1)::INT, split_part(end_date, '-', 2)::INT, split_part(end_date, '-', 3)::INT) AS DATE) END AS d,
    CASE WHEN regexp_full_match(start_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN split_part(start_time, ':', 1)::INT * 60 + split_part(start_time, ':', 2)::INT END AS a,
    CASE WHEN regexp_full_match(end_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN split_part(end_time, ':', 1)::INT * 60 + split_part(end_time, ':', 2)::INT END AS b
  FROM shifts WHERE company_id = 21 AND employee_id IS NOT NULL),
p AS (
  SELECT shift_id, employee_id, tol, CAST(CASE WHEN a < b THEN d ELSE d - 1 END AS TIMESTAMP) + to_minutes(a) AS planned_start,
         CAST(d AS TIMESTAMP) + to_minutes(b) AS planned_end
  FROM s WHERE d IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL),
v AS (
  SELECT DISTINCT punch_id, employee_id, CAST(TRY_CAST(printf('%04d-%02d-%02d', split_part(punch_date, '-', 1)::INT, split_part(punch_date, '-', 2)::INT, split_part(punch_date, '-', 3)::INT) AS DATE) AS TIMESTAMP)
         + to_minutes(split_part(punch_time, ':', 1)::INT * 60 + split_part(punch_time, ':', 2)::INT) AS stamp
  FROM punches WHERE employee_id IS NOT NULL AND store_id IS NOT NULL AND regexp_full_match(punch_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND regexp_full_match(punch_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')),
m AS (
  SELECT p.*, min(stamp) AS first_punch, max(stamp) AS last_punch, count(stamp) AS n
  FROM p LEFT JOIN v ON v.employee_id = p.employee_id AND stamp BETWEEN planned_start - INTERVAL 3 HOUR AND planned_end + INTERVAL 3 HOUR
  WHERE planned_end <= TIMESTAMP '${as_of}' - INTERVAL 3 HOUR GROUP BY ALL),
l AS (SELECT *, date_diff('minute', planned_start, first_punch) AS late, date_diff('minute', last_punch, planned_end) AS early FROM m)
SELECT shift_id, employee_id, planned_start, planned_end, first_punch, last_punch,
       CASE WHEN n > 0 THEN CASE WHEN late > 0 AND late > tol THEN late ELSE 0 END END AS late_min,
       CASE WHEN n > 1 THEN CASE WHEN early > 0 AND early > tol THEN early ELSE 0 END END AS early_min
FROM l
