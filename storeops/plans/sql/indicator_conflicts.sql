WITH v AS (SELECT *, count(*) AS n FROM indicators GROUP BY ALL)
SELECT employee_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS versions
FROM v GROUP BY employee_id HAVING count(*) >= 2
