WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn FROM tickets)
  WHERE rn = 1)
SELECT store_id, date_trunc('hour', created_at - INTERVAL 3 HOUR) AS hour_start, count(*) AS arrivals
FROM cur WHERE store_id IS NOT NULL GROUP BY ALL
