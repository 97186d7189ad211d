WITH r AS (SELECT CAST(TIMESTAMP '${as_of}' - INTERVAL 3 HOUR AS DATE) AS d),
k AS (SELECT DISTINCT store_id, user_id FROM ${store_open_status} o JOIN users u ON u.username = CAST(manager_id + 2100000000 AS VARCHAR)),
s AS (
  SELECT DISTINCT shift_id, employee_id, store_id, split_part(start_time, ':', 1)::INT * 60 + split_part(start_time, ':', 2)::INT
           < split_part(end_time, ':', 1)::INT * 60 + split_part(end_time, ':', 2)::INT AS same_day,
         TRY_CAST(printf('%04d-%02d-%02d', split_part(end_date, '-', 1)::INT, split_part(end_date, '-', 2)::INT, split_part(end_date, '-', 3)::INT) AS DATE) AS e
  FROM shifts WHERE company_id = 21 AND employee_id IS NOT NULL AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND regexp_full_match(start_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(end_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')),
p AS (SELECT store_id, count(DISTINCT employee_id) AS planned_staff FROM s, r WHERE CASE WHEN same_day THEN e ELSE e - 1 END = d GROUP BY 1),
f AS (SELECT user_id, k.store_id, merch_actual, merch_target, coalesce(waiting_tickets, 0) AS waiting, coalesce(planned_staff, 0) AS planned_staff, d
      FROM k CROSS JOIN r LEFT JOIN ${store_daily_sales} v ON v.store_id = k.store_id AND v.sale_date = d - 1
      LEFT JOIN ${store_queue_depth} q ON q.store_id = k.store_id LEFT JOIN p ON p.store_id = k.store_id)
SELECT user_id, store_id, merch_actual, merch_target, waiting, planned_staff,
       'Bom dia' || CASE WHEN merch_actual IS NOT NULL AND merch_target IS NOT NULL
         THEN '. Vendas de ontem: R$ ' || merch_actual || ' de R$ ' || merch_target ELSE '' END
         || '. Clientes na fila: ' || waiting || '. Equipe prevista: ' || planned_staff AS message,
       'message' AS type, '' AS image_url, '' AS send_at, '' AS text, '' AS intent, d AS run_date FROM f
