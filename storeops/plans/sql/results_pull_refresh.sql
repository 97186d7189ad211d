WITH y AS (SELECT CAST(TIMESTAMP '${as_of}' AS DATE) - 1 AS d),
m AS (SELECT employee_id, sum(merch_actual) AS ma, sum(merch_target) AS mt, sum(credit_actual) AS ca, sum(credit_target) AS ct
      FROM merchandise_sales, y WHERE sale_year = year(d) AND sale_month = month(d) AND sale_day <= day(d) GROUP BY 1),
s AS (SELECT employee_id, sum(service_actual) AS sa, sum(service_target) AS st
      FROM service_sales, y WHERE sale_year = year(d) AND sale_month = month(d) AND sale_day <= day(d) GROUP BY 1),
p AS (SELECT coalesce(m.employee_id, s.employee_id) AS employee_id,
             CASE WHEN mt = 0 THEN 0 ELSE CAST(ma AS DOUBLE) / CAST(mt AS DOUBLE) * 100 END AS merch_pct,
             CASE WHEN ct = 0 THEN 0 ELSE CAST(ca AS DOUBLE) / CAST(ct AS DOUBLE) * 100 END AS credit_pct,
             CASE WHEN st = 0 THEN 0 ELSE CAST(sa AS DOUBLE) / CAST(st AS DOUBLE) * 100 END AS service_pct
      FROM m FULL JOIN s ON m.employee_id = s.employee_id),
a AS (
  SELECT 'vendedor' AS profile, user_id, employee_id AS scope_id, merch_pct, credit_pct, service_pct
  FROM p JOIN ${seller_roster} r USING (employee_id) JOIN users u ON u.username = CAST(employee_id + 2100000000 AS VARCHAR)
  UNION ALL
  SELECT 'gerente', user_id, store_id, merch_pct, credit_pct, service_pct
  FROM (SELECT DISTINCT store_id, manager_id FROM stores WHERE store_id IS NOT NULL) g
  JOIN users u ON u.username = CAST(manager_id + 2100000000 AS VARCHAR) LEFT JOIN ${store_scorecard} c USING (store_id))
SELECT *, TIMESTAMP '${as_of}' - INTERVAL 3 HOUR AS refreshed_at FROM a
