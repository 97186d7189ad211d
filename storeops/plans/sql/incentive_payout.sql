WITH y AS (SELECT CAST(TIMESTAMP '${as_of}' AS DATE) - 1 AS d),
o AS (
  SELECT DISTINCT incentive_id, employee_id, lower(trim(indicator)) AS k, min_pct, reward FROM incentives, y
  WHERE year = year(d) AND month = month(d) AND company = '21' AND employee_id IS NOT NULL AND min_pct IS NOT NULL
    AND reward IS NOT NULL AND lower(trim(indicator)) IN ('mercantil', 'cdc', 'servico')),
m AS (SELECT employee_id, sum(merch_actual) AS ma, sum(merch_target) AS mt, sum(credit_actual) AS ca, sum(credit_target) AS ct
      FROM merchandise_sales, y WHERE sale_year = year(d) AND sale_month = month(d) AND sale_day <= day(d) GROUP BY 1),
s AS (SELECT employee_id, sum(service_actual) AS sa, sum(service_target) AS st
      FROM service_sales, y WHERE sale_year = year(d) AND sale_month = month(d) AND sale_day <= day(d) GROUP BY 1),
a AS (SELECT employee_id, 'mercantil' AS k, ma AS sold, mt AS due FROM m
      UNION ALL SELECT employee_id, 'cdc', ca, ct FROM m UNION ALL SELECT employee_id, 'servico', sa, st FROM s),
r AS (
  SELECT o.employee_id, o.k, arg_max(reward, min_pct * 1000000000000 + reward) FILTER (
           WHERE CASE WHEN due = 0 THEN min_pct <= 0 ELSE (sold * 100 - min_pct * due) * sign(due) >= 0 END) AS reward
  FROM o LEFT JOIN a ON a.employee_id = o.employee_id AND a.k = o.k GROUP BY ALL),
p AS (SELECT employee_id, coalesce(max(reward) FILTER (WHERE k = 'mercantil'), 0) AS merch_reward,
             coalesce(max(reward) FILTER (WHERE k = 'cdc'), 0) AS credit_reward,
             coalesce(max(reward) FILTER (WHERE k = 'servico'), 0) AS service_reward FROM r GROUP BY 1)
SELECT *, merch_reward + credit_reward + service_reward AS total_reward FROM p
