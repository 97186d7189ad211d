WITH ru AS (
  SELECT CASE grouping(division_id, region_id, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'region'
              WHEN 3 THEN 'division' ELSE 'total' END AS level,
         division_id, region_id, store_id,
         sum(merch_target) AS target, sum(merch_actual) AS actual,
         count(DISTINCT employee_id) AS sellers
  FROM merchandise_sales WHERE sale_year = year((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_month = month((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_day <= day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))
  GROUP BY ROLLUP (division_id, region_id, store_id)),
st AS (SELECT *, CASE WHEN target = 0 THEN 0.0 ELSE CAST(actual AS DOUBLE) / CAST(target AS DOUBLE) * 100 END AS pct FROM ru WHERE level = 'store' AND target > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY pct DESC, store_id, division_id) AS position
           FROM st WHERE pct IS NOT NULL)
SELECT region_id, CAST(position AS INTEGER) AS position, store_id, division_id, pct FROM ranked WHERE position <= 5
