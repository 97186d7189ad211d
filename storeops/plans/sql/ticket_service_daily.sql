WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn FROM tickets)
  WHERE rn = 1)
SELECT store_id, CAST(created_at - INTERVAL 3 HOUR AS DATE) AS local_day,
  count(*) AS created, count(started_at) AS started, count(finished_at) AS finished,
  count(*) FILTER (WHERE status = 'CANCELADO') AS cancelled,
  count(*) FILTER (WHERE status = 'NAO_INICIADO') AS waiting,
  avg(date_diff('microsecond', created_at, started_at) / 60000000.0) AS avg_wait_min,
  max(date_diff('microsecond', created_at, started_at) / 60000000.0) AS max_wait_min,
  avg(date_diff('microsecond', started_at, finished_at) / 60000000.0) AS avg_handle_min
FROM cur WHERE store_id IS NOT NULL GROUP BY ALL
