WITH sent AS (
  SELECT DISTINCT delivery_id, run_date, sent_at, TRY_CAST(regexp_replace(trim(login), '\.0$', '') AS BIGINT) - 2100000000 AS employee_id
  FROM deliveries
  WHERE status = 'ENTREGUE' AND regexp_full_match(regexp_replace(trim(login), '\.0$', ''), '[1-9][0-9]{0,17}')),
chats AS (
  SELECT c.employee_id, t.started_at FROM ${ticket_state_merge} t
  JOIN (SELECT DISTINCT ticket_id, employee_id FROM chat_claims) c USING (ticket_id))
SELECT delivery_id, s.employee_id, run_date, sent_at, count(started_at) AS chats_started,
       min(started_at) AS first_started_at, (epoch_us(min(started_at)) - epoch_us(sent_at)) / 60000000.0 AS response_min
FROM sent s LEFT JOIN chats c
  ON c.employee_id = s.employee_id AND started_at >= sent_at AND started_at < sent_at + INTERVAL 30 MINUTE
WHERE s.employee_id > 0 GROUP BY delivery_id, s.employee_id, run_date, sent_at
