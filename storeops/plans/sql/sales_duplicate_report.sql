SELECT 'merchandise_sales' AS source, employee_id, store_id, division_id, region_id, sale_year, sale_month, sale_day, copies FROM (
  SELECT employee_id, store_id, division_id, region_id, sale_year, sale_month, sale_day, merch_target, merch_actual, credit_target, credit_actual, count(*) AS copies
  FROM merchandise_sales GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'service_sales' AS source, employee_id, store_id, division_id, region_id, sale_year, sale_month, sale_day, copies FROM (
  SELECT employee_id, store_id, division_id, region_id, sale_year, sale_month, sale_day, service_target, service_actual, count(*) AS copies
  FROM service_sales GROUP BY ALL HAVING count(*) > 1)
