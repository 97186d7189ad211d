WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn
        FROM tickets WHERE exported_at <= TIMESTAMP '${as_of}')
  WHERE rn = 1),
depth AS (
  SELECT store_id, count(*) AS waiting_tickets, count(customer_name) AS waiting_customers
  FROM cur WHERE status = 'NAO_INICIADO' AND store_id IS NOT NULL GROUP BY store_id)
SELECT * FROM depth
