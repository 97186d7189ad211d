WITH md AS (
  SELECT store_id, TRY_CAST(printf('%04d-%02d-%02d', sale_year, sale_month, sale_day) AS DATE) AS sale_date,
         merch_target, merch_actual, credit_target, credit_actual FROM merchandise_sales),
sd AS (
  SELECT store_id, TRY_CAST(printf('%04d-%02d-%02d', sale_year, sale_month, sale_day) AS DATE) AS sale_date,
         service_target, service_actual FROM service_sales),
m AS (SELECT store_id, sale_date, sum(merch_target) AS merch_target, sum(merch_actual) AS merch_actual,
             sum(credit_target) AS credit_target, sum(credit_actual) AS credit_actual
      FROM md WHERE sale_date IS NOT NULL GROUP BY ALL),
s AS (SELECT store_id, sale_date, sum(service_target) AS service_target, sum(service_actual) AS service_actual
      FROM sd WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(m.store_id, s.store_id) AS store_id, coalesce(m.sale_date, s.sale_date) AS sale_date,
  m.merch_target, m.merch_actual, m.credit_target, m.credit_actual, s.service_target, s.service_actual
FROM m FULL OUTER JOIN s ON m.store_id = s.store_id AND m.sale_date = s.sale_date
