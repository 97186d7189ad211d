SELECT employee_id, count(DISTINCT store_id) AS stores, min(store_id) AS first_store, sum(merch_actual) AS actual
FROM merchandise_sales WHERE sale_year = year((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_month = month((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_day <= day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))
GROUP BY employee_id HAVING count(DISTINCT store_id) >= 2
