WITH vp AS (
  SELECT DISTINCT punch_id, employee_id, store_id, CASE WHEN regexp_matches(punch_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(punch_date, '-', 1) AS INTEGER), CAST(split_part(punch_date, '-', 2) AS INTEGER), CAST(split_part(punch_date, '-', 3) AS INTEGER)) AS DATE) END AS work_day, CASE WHEN regexp_matches(punch_time, '^[0-9]{1,2}:[0-9]{2}$') AND CAST(split_part(punch_time, ':', 1) AS INTEGER) <= 23 AND CAST(split_part(punch_time, ':', 2) AS INTEGER) <= 59 THEN CAST(split_part(punch_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(punch_time, ':', 2) AS INTEGER) END AS minute
  FROM punches WHERE employee_id IS NOT NULL AND store_id IS NOT NULL),
ok AS (SELECT * FROM vp WHERE work_day IS NOT NULL AND minute IS NOT NULL),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, store_id, work_day ORDER BY minute, punch_id) AS rn,
            lead(minute) OVER (PARTITION BY employee_id, store_id, work_day ORDER BY minute, punch_id) AS nxt
  FROM ok),
iv AS (SELECT employee_id, store_id, work_day, minute AS a, nxt AS b FROM seq WHERE rn % 2 = 1 AND nxt IS NOT NULL AND nxt > minute),
hrs AS (SELECT employee_id, store_id, work_day, h FROM iv, range(0, 24) AS t(h) WHERE h * 60 < b AND (h + 1) * 60 > a)
SELECT store_id, CAST(work_day AS TIMESTAMP) + h * INTERVAL 1 HOUR AS hour_start, count(DISTINCT employee_id) AS staff
FROM hrs GROUP BY ALL
