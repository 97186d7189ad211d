WITH u AS (SELECT *, regexp_replace(trim(username), '\.0$', '') AS clean FROM users),
e AS (SELECT employee_id, CAST(employee_id + 2100000000 AS VARCHAR) AS login FROM employees)
SELECT 'create' AS action, employee_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS username
FROM e WHERE NOT EXISTS (SELECT 1 FROM u WHERE clean = login)
UNION ALL SELECT 'rename', employee_id, user_id, username FROM e JOIN u ON clean = login WHERE username <> login
UNION ALL SELECT 'duplicate', employee_id, user_id, username FROM e JOIN u ON clean = login
  WHERE (SELECT count(*) FROM u o WHERE o.clean = e.login) > 1
UNION ALL SELECT 'close', TRY_CAST(clean AS BIGINT) - 2100000000, user_id, username
FROM u WHERE regexp_full_match(clean, '[1-9][0-9]{0,17}') AND TRY_CAST(clean AS BIGINT) > 2100000000
  AND clean NOT IN (SELECT login FROM e)
