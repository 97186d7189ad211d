WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn
        FROM tickets WHERE exported_at <= TIMESTAMP '${as_of}')
  WHERE rn = 1),
win AS (SELECT CAST(CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE) AS TIMESTAMP) AS ws, TIMESTAMP '${as_of}' AS we),
touched AS (
  SELECT cur.* FROM cur, win, (VALUES (1), (2), (3)) AS k(n)
  WHERE (n = 1 AND created_at BETWEEN ws AND we)
     OR (n = 2 AND started_at BETWEEN ws AND we)
     OR (n = 3 AND finished_at BETWEEN ws AND we)),
counts AS (
  SELECT store_id,
    count(*) FILTER (WHERE status = 'NAO_INICIADO') AS waiting,
    count(*) FILTER (WHERE status = 'INICIADO') AS started,
    count(*) FILTER (WHERE status = 'EM_ANDAMENTO') AS in_progress,
    count(*) FILTER (WHERE status = 'FINALIZADO') AS finished,
    count(*) FILTER (WHERE status <> 'NAO_INICIADO') AS started_total
  FROM touched WHERE store_id IS NOT NULL AND status IS NOT NULL GROUP BY store_id)
SELECT * FROM counts
