WITH m AS (
  SELECT employee_id, store_id, division_id, region_id,
         sum(merch_target) AS mt, sum(merch_actual) AS ma, sum(credit_target) AS ct, sum(credit_actual) AS ca
  FROM merchandise_sales WHERE sale_year = year((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_month = month((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_day <= day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))
  GROUP BY employee_id, store_id, division_id, region_id),
s AS (
  SELECT employee_id, store_id, division_id, region_id,
         sum(service_target) AS st, sum(service_actual) AS sa
  FROM service_sales WHERE sale_year = year((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_month = month((CAST(TIMESTAMP '${as_of}' AS DATE) - 1)) AND sale_day <= day((CAST(TIMESTAMP '${as_of}' AS DATE) - 1))
  GROUP BY employee_id, store_id, division_id, region_id),
mtd AS (
  SELECT coalesce(m.employee_id, s.employee_id) AS employee_id,
         coalesce(m.store_id, s.store_id) AS store_id,
         coalesce(m.division_id, s.division_id) AS division_id,
         coalesce(m.region_id, s.region_id) AS region_id,
         CAST(CASE WHEN m.employee_id IS NULL THEN NULL WHEN m.mt = 0 THEN 0 ELSE 1 END AS INTEGER) AS has_target,
         CASE WHEN m.mt = 0 THEN 0.0 ELSE CAST(m.ma AS DOUBLE) / CAST(m.mt AS DOUBLE) * 100 END AS merch_pct,
         CASE WHEN m.ct = 0 THEN 0.0 ELSE CAST(m.ca AS DOUBLE) / CAST(m.ct AS DOUBLE) * 100 END AS credit_pct,
         CASE WHEN s.st = 0 THEN 0.0 ELSE CAST(s.sa AS DOUBLE) / CAST(s.st AS DOUBLE) * 100 END AS service_pct
  FROM m FULL OUTER JOIN s
    ON m.employee_id = s.employee_id AND m.store_id = s.store_id
   AND m.division_id = s.division_id AND m.region_id = s.region_id),
cls AS (
  SELECT *,
    CASE WHEN has_target = 0 THEN 'Sem meta'
         WHEN merch_pct >= 100 AND credit_pct >= 100 AND service_pct >= 100 THEN 'Reconheça'
         WHEN merch_pct < 100 AND credit_pct < 100 AND service_pct < 100 THEN 'Analise'
         ELSE 'Incentive' END AS status,
    CASE WHEN has_target = 0 THEN 'Colaborador não possui meta.'
         WHEN merch_pct >= 100 AND credit_pct >= 100 AND service_pct >= 100 THEN 'Atingindo Mercantil, CDC e S&S'
         WHEN merch_pct IS NULL OR credit_pct IS NULL OR service_pct IS NULL THEN 'Não atingiu nenhum indicador'
         WHEN merch_pct < 100 AND credit_pct < 100 AND service_pct < 100 THEN 'Não atingiu nenhum indicador'
         WHEN merch_pct >= 100 AND credit_pct >= 100 THEN 'Atingindo Mercantil e CDC'
         WHEN merch_pct >= 100 AND service_pct >= 100 THEN 'Atingindo Mercantil e S&S'
         WHEN merch_pct >= 100 THEN 'Atingindo Mercantil'
         WHEN credit_pct >= 100 AND service_pct >= 100 THEN 'Atingindo CDC e S&S'
         WHEN credit_pct >= 100 THEN 'Atingindo CDC'
         ELSE 'Atingindo S&S' END AS label
  FROM mtd)
SELECT * FROM cls
