SELECT e.employee_id, u.username, u.user_id
FROM employees e JOIN users u ON u.username = CAST(e.employee_id + 2100000000 AS VARCHAR)
