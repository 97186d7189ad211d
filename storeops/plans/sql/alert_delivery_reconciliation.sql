WITH a AS (
  SELECT run_date, regexp_replace(trim(username), '\.0$', '') AS login, count(*) AS alerts
  FROM sent_alerts LEFT JOIN users USING (user_id) GROUP BY ALL),
d AS (
  SELECT run_date, regexp_replace(trim(login), '\.0$', '') AS login,
         count(*) FILTER (status = 'ENTREGUE') AS delivered,
         count(*) FILTER (status IS DISTINCT FROM 'ENTREGUE') AS not_delivered
  FROM (SELECT DISTINCT * FROM deliveries) GROUP BY ALL),
b AS (
  SELECT coalesce(a.run_date, d.run_date) AS run_date, coalesce(a.login, d.login) AS login,
         coalesce(alerts, 0) AS alerts, coalesce(delivered, 0) AS delivered, coalesce(not_delivered, 0) AS not_delivered
  FROM a FULL JOIN d ON a.run_date = d.run_date AND a.login IS NOT DISTINCT FROM d.login)
SELECT *, greatest(alerts - delivered, 0) AS missing, greatest(delivered - alerts, 0) AS surplus FROM b
