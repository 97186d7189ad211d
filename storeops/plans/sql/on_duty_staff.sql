WITH duty AS (
  SELECT employee_id, store_id,
         count(DISTINCT CASE WHEN punch_time IS NOT NULL THEN punch_id END) AS punch_count
  FROM punches
  WHERE punch_date = strftime(CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE), '%Y-%m-%d') AND company_id = 21
    AND employee_id IS NOT NULL AND store_id IS NOT NULL
  GROUP BY employee_id, store_id)
SELECT employee_id, store_id, punch_count, punch_count % 2 = 1 AS on_duty FROM duty
