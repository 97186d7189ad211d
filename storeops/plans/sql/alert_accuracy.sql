WITH a AS (SELECT delivery_id, employee_id, sent_at FROM ${alert_response}),
g AS (SELECT manager_id AS employee_id, min(store_id) AS store_id FROM stores WHERE manager_id IS NOT NULL AND store_id IS NOT NULL GROUP BY 1),
v AS (
  SELECT DISTINCT punch_id, employee_id, store_id, CAST(TRY_CAST(printf('%04d-%02d-%02d', split_part(punch_date, '-', 1)::INT, split_part(punch_date, '-', 2)::INT, split_part(punch_date, '-', 3)::INT) AS DATE) AS TIMESTAMP)
         + to_minutes(split_part(punch_time, ':', 1)::INT * 60 + split_part(punch_time, ':', 2)::INT) AS stamp
  FROM punches WHERE employee_id IS NOT NULL AND store_id IS NOT NULL AND regexp_full_match(punch_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND regexp_full_match(punch_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')),
l AS (
  SELECT delivery_id, store_id FROM a JOIN v USING (employee_id)
  WHERE stamp <= sent_at - INTERVAL 3 HOUR AND CAST(stamp AS DATE) = CAST(sent_at - INTERVAL 3 HOUR AS DATE)
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY stamp DESC, store_id) = 1),
s AS (SELECT a.*, coalesce(g.store_id, l.store_id) AS store_id FROM a LEFT JOIN g USING (employee_id) LEFT JOIN l USING (delivery_id)),
e AS (SELECT store_id, status, exported_at, lead(exported_at) OVER (PARTITION BY ticket_id ORDER BY exported_at) AS until FROM (SELECT DISTINCT * FROM tickets)),
w AS (SELECT delivery_id, count(*) AS n FROM s JOIN e USING (store_id) WHERE status = 'NAO_INICIADO' AND exported_at <= sent_at AND (until IS NULL OR until > sent_at) GROUP BY 1),
t AS (SELECT delivery_id, count(*) AS n FROM s JOIN ${ticket_state_merge} c USING (store_id) WHERE created_at <= sent_at AND sent_at < started_at GROUP BY 1)
SELECT s.delivery_id, employee_id, sent_at, store_id, CASE WHEN store_id IS NOT NULL THEN coalesce(w.n, 0) END AS shown_waiting,
       CASE WHEN store_id IS NOT NULL THEN coalesce(t.n, 0) END AS really_waiting
FROM s LEFT JOIN w ON w.delivery_id = s.delivery_id LEFT JOIN t ON t.delivery_id = s.delivery_id
