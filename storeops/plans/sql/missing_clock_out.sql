WITH p AS (
  SELECT *, CASE WHEN regexp_matches(punch_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(punch_date, '-', 1) AS INTEGER), CAST(split_part(punch_date, '-', 2) AS INTEGER), CAST(split_part(punch_date, '-', 3) AS INTEGER)) AS DATE) END AS punch_day FROM punches
  WHERE company_id = 21 AND employee_id IS NOT NULL AND store_id IS NOT NULL),
c AS (SELECT employee_id, store_id, punch_day,
             count(DISTINCT CASE WHEN punch_time IS NOT NULL THEN punch_id END) AS punch_count
      FROM p WHERE punch_day < CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE) GROUP BY ALL)
SELECT * FROM c WHERE punch_count % 2 = 1
