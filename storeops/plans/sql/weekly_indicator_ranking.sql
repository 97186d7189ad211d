WITH i AS (
  SELECT employee_id, max(total_leads_semana) AS leads, max(total_leads_semana_prev) AS leads_prev,
         max(total_app_dois_semana) AS app_sales, max(total_app_dois_semana_prev) AS app_sales_prev
  FROM indicators GROUP BY employee_id),
x AS (
  SELECT * FROM (SELECT DISTINCT store_id, employee_id FROM ${month_to_date_attainment})
  JOIN i USING (employee_id) WHERE employee_id IN (SELECT employee_id FROM ${seller_roster}))
SELECT store_id, employee_id, leads, leads_prev, leads - leads_prev AS leads_change,
       CASE WHEN leads IS NOT NULL THEN rank() OVER (PARTITION BY store_id ORDER BY leads DESC NULLS LAST) END AS leads_rank,
       app_sales, app_sales_prev, app_sales - app_sales_prev AS app_change,
       CASE WHEN app_sales IS NOT NULL THEN rank() OVER (PARTITION BY store_id ORDER BY app_sales DESC NULLS LAST) END AS app_rank
FROM x
