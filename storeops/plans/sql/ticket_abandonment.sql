WITH cur AS (
  SELECT ticket_id, store_id, status, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn FROM tickets)
  WHERE rn = 1),
history AS (
  SELECT ticket_id,
    min(exported_at) FILTER (WHERE status = 'CANCELADO') AS cancel_seen_at,
    count(started_at) AS starts
  FROM tickets GROUP BY ticket_id),
t AS (
  SELECT cur.store_id, cur.created_at, history.cancel_seen_at,
    coalesce(cur.status = 'CANCELADO' AND history.starts = 0, false) AS abandoned
  FROM cur JOIN history USING (ticket_id)
  WHERE cur.store_id IS NOT NULL)
SELECT store_id, CAST(created_at - INTERVAL 3 HOUR AS DATE) AS local_day,
  count(*) AS created,
  count(*) FILTER (WHERE abandoned) AS abandoned,
  (count(*) FILTER (WHERE abandoned)) / count(*) AS abandoned_share,
  avg(date_diff('microsecond', created_at, cancel_seen_at) / 60000000.0) FILTER (WHERE abandoned) AS avg_minutes_to_cancel,
  max(date_diff('microsecond', created_at, cancel_seen_at) / 60000000.0) FILTER (WHERE abandoned) AS max_minutes_to_cancel
FROM t GROUP BY ALL
