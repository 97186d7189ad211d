SELECT 'merchandise_sales.employee_id' AS check_name, employee_id AS code, count(*) AS row_count FROM merchandise_sales WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'service_sales.employee_id' AS check_name, employee_id AS code, count(*) AS row_count FROM service_sales WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'punches.employee_id' AS check_name, employee_id AS code, count(*) AS row_count FROM punches WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'merchandise_sales.store_id' AS check_name, store_id AS code, count(*) AS row_count FROM merchandise_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'service_sales.store_id' AS check_name, store_id AS code, count(*) AS row_count FROM service_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'category_flash.store_id' AS check_name, store_id AS code, count(*) AS row_count FROM category_flash WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'punches.store_id' AS check_name, store_id AS code, count(*) AS row_count FROM punches WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'tickets.store_id' AS check_name, store_id AS code, count(*) AS row_count FROM tickets WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
