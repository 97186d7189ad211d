WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn
        FROM tickets WHERE exported_at <= TIMESTAMP '${as_of}')
  WHERE rn = 1),
win AS (SELECT CAST(CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE) AS TIMESTAMP) AS ws, TIMESTAMP '${as_of}' AS we),
touched AS (
  SELECT cur.* FROM cur, win
  WHERE created_at BETWEEN ws AND we OR started_at BETWEEN ws AND we OR finished_at BETWEEN ws AND we),
counts AS (
  SELECT store_id,
    count(*) FILTER (WHERE status = 'NAO_INICIADO') AS waiting,
    count(*) FILTER (WHERE status = 'INICIADO') AS started,
    count(*) FILTER (WHERE status = 'EM_ANDAMENTO') AS in_progress,
    count(*) FILTER (WHERE status = 'FINALIZADO') AS finished,
    count(*) FILTER (WHERE status <> 'NAO_INICIADO') AS started_total
  FROM touched WHERE store_id IS NOT NULL AND status IS NOT NULL GROUP BY store_id),
p AS (SELECT store_id, waiting, started, in_progress, finished, started_total AS total,
        CASE WHEN started_total > 0 THEN CAST(floor((200 * started + started_total) / (2 * started_total)) AS BIGINT) ELSE 0 END AS started_pct, CASE WHEN started_total > 0 THEN CAST(floor((200 * in_progress + started_total) / (2 * started_total)) AS BIGINT) ELSE 0 END AS in_progress_pct, CASE WHEN started_total > 0 THEN CAST(floor((200 * finished + started_total) / (2 * started_total)) AS BIGINT) ELSE 0 END AS finished_pct
      FROM counts)
SELECT *, 'Total: ' || total || '; INICIADO ' || started || ' (' || started_pct || '%); EM_ANDAMENTO ' || in_progress
  || ' (' || in_progress_pct || '%); FINALIZADO ' || finished || ' (' || finished_pct || '%).' || chr(10)
  || CASE WHEN waiting > 0 THEN 'Sellers alerted.' ELSE 'All customers served up to ' || strftime((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR), '%H:%M') || '.' END AS message
FROM p
