WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn FROM tickets)
  WHERE rn = 1)
SELECT store_id,
       count(*) FILTER (WHERE status = 'NAO_INICIADO') AS waiting,
       count(*) FILTER (WHERE status IN ('INICIADO', 'EM_ANDAMENTO')) AS in_service,
       max(exported_at) AS last_export
FROM latest WHERE store_id IS NOT NULL GROUP BY store_id
