SELECT ticket_id, store_id, created_at, created_at + INTERVAL 15 MINUTE AS due_at FROM (SELECT DISTINCT * FROM tickets)
WHERE started_at > created_at + INTERVAL 15 MINUTE
   OR (started_at IS NULL AND status = 'NAO_INICIADO' AND exported_at > created_at + INTERVAL 15 MINUTE)
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at) = 1
