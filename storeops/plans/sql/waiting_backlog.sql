WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn
        FROM tickets WHERE exported_at <= TIMESTAMP '${as_of}')
  WHERE rn = 1)
SELECT store_id, count(*) AS overdue, min(created_at) AS oldest_created_at,
  CAST(floor(max(date_diff('microsecond', created_at, TIMESTAMP '${as_of}')) / 60000000.0) AS BIGINT) AS max_wait_min
FROM cur
WHERE status = 'NAO_INICIADO' AND store_id IS NOT NULL AND created_at <= TIMESTAMP '${as_of}'
  AND date_diff('microsecond', created_at, TIMESTAMP '${as_of}') > 15 * 60000000
GROUP BY store_id
