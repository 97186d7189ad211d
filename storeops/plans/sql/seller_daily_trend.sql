WITH d AS (
  SELECT employee_id, store_id, sale_year, sale_month, sale_day,
         sum(merch_target) AS day_target, sum(merch_actual) AS day_actual
  FROM merchandise_sales GROUP BY employee_id, store_id, sale_year, sale_month, sale_day),
r AS (
  SELECT *,
    sum(day_target) OVER (PARTITION BY employee_id, store_id, sale_year, sale_month ORDER BY sale_day) AS mtd_target,
    sum(day_actual) OVER (PARTITION BY employee_id, store_id, sale_year, sale_month ORDER BY sale_day) AS mtd_actual
  FROM d)
SELECT *, CASE WHEN mtd_target = 0 THEN 0.0 ELSE CAST(mtd_actual AS DOUBLE) / CAST(mtd_target AS DOUBLE) * 100 END AS mtd_pct FROM r
