WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn
        FROM tickets WHERE exported_at <= TIMESTAMP '${as_of}')
  WHERE rn = 1),
win AS (SELECT CAST(CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE) AS TIMESTAMP) AS ws, TIMESTAMP '${as_of}' AS we)
SELECT cur.* FROM cur, win
WHERE status IN ('NAO_INICIADO', 'INICIADO', 'EM_ANDAMENTO', 'FINALIZADO') AND created_at BETWEEN ws AND we
