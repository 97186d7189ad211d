WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn
        FROM tickets WHERE exported_at <= TIMESTAMP '${as_of}')
  WHERE rn = 1),
recent AS (
  SELECT DISTINCT store_id FROM cur
  WHERE store_id IS NOT NULL
    AND CAST(created_at - INTERVAL 3 HOUR AS DATE) = CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE)
    AND ((CAST(floor(date_diff('microsecond', created_at, TIMESTAMP '${as_of}') / 60000000.0) AS BIGINT) % 60 + 60) % 60) <= 3)
SELECT * FROM recent
