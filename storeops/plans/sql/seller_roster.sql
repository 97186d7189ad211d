WITH roster AS (
  SELECT employee_id, full_name, job_title, company_id,
    CASE WHEN strpos(full_name, ' ') > 0
         THEN split_part(full_name, ' ', 1) || ' ' || upper(substr(full_name, strpos(full_name, ' ') + 1, 1))
         ELSE full_name END AS short_name,
    employee_id + 2100000000 AS username
  FROM employees
  WHERE upper(job_title) LIKE '%VENDEDOR%'
     OR (upper(job_title) LIKE '%ASSESSOR DE VENDAS%' AND upper(job_title) NOT LIKE '%APRENDIZ%' AND company_id = 21))
SELECT * FROM roster
