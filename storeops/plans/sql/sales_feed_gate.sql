WITH y AS (SELECT CAST(TIMESTAMP '${as_of}' AS DATE) - 1 AS d),
v AS (SELECT store_id, sale_date, merch_actual AS a FROM ${store_daily_sales}),
u AS (SELECT store_id, quantile_cont(CAST(a AS DOUBLE), 0.5) AS usual, count(a) AS days FROM v, y
      WHERE sale_date BETWEEN d - 28 AND d - 1 GROUP BY 1 HAVING count(a) >= 7),
w AS (SELECT u.store_id, usual, days, quantile_cont(abs(CAST(a AS DOUBLE) - usual), 0.5) AS spread
      FROM u JOIN v USING (store_id), y WHERE sale_date BETWEEN d - 28 AND d - 1 AND a IS NOT NULL GROUP BY ALL),
l AS (SELECT store_id, a AS actual FROM v, y WHERE sale_date = d),
r AS (SELECT w.*, actual, CASE WHEN actual IS NULL THEN 'missing' WHEN round(CAST(actual AS DOUBLE) - usual + 5 * spread, 4) < 0 THEN 'low'
             WHEN round(CAST(actual AS DOUBLE) - usual - 5 * spread, 4) > 0 THEN 'high' END AS reason FROM w LEFT JOIN l USING (store_id))
SELECT store_id, reason, actual, usual, spread, days FROM r WHERE reason IS NOT NULL
