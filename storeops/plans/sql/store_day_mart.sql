WITH w AS (
  SELECT store_id, work_day AS day, count(DISTINCT employee_id) AS staff, sum(worked_minutes) / 60 AS worked_hours
  FROM ${worked_minutes} GROUP BY ALL),
c AS (
  SELECT store_id, local_day AS day, created AS chats_created, started AS chats_started,
         cancelled AS chats_cancelled, avg_wait_min FROM ${ticket_service_daily}),
s AS (SELECT * RENAME (sale_date AS day) FROM ${store_daily_sales}),
k AS (SELECT store_id, day FROM s UNION SELECT store_id, day FROM c UNION SELECT store_id, day FROM w)
SELECT k.*, s.* EXCLUDE (store_id, day), c.* EXCLUDE (store_id, day), staff, worked_hours,
       CASE WHEN worked_hours <> 0 THEN CAST(merch_actual AS DOUBLE) / worked_hours END AS sales_per_hour
FROM k LEFT JOIN s ON s.store_id = k.store_id AND s.day = k.day
  LEFT JOIN c ON c.store_id = k.store_id AND c.day = k.day LEFT JOIN w ON w.store_id = k.store_id AND w.day = k.day
