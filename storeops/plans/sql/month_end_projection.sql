WITH a AS (
  SELECT employee_id, store_id, division_id, region_id,
    sum(CASE WHEN sale_day <= day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) THEN merch_actual END) AS mtd_actual,
    sum(merch_target) AS month_target
  FROM merchandise_sales WHERE sale_year = year((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_month = month((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))
  GROUP BY ALL)
SELECT *, CAST(mtd_actual AS DOUBLE) * day(last_day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))) / day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AS projected_actual,
  CASE WHEN month_target <> 0 THEN 100.0 * (CAST(mtd_actual AS DOUBLE) * day(last_day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))) / day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))) / CAST(month_target AS DOUBLE) END AS projected_pct
FROM a
