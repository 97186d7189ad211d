WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn FROM tickets)
  WHERE rn = 1),
w AS (SELECT store_id, CAST(created_at - INTERVAL 3 HOUR AS DATE) AS local_day, created_at, started_at
      FROM cur WHERE store_id IS NOT NULL AND started_at IS NOT NULL AND started_at > created_at),
e AS (SELECT store_id, local_day, created_at AS ts, 1 AS d FROM w
      UNION ALL SELECT store_id, local_day, started_at, -1 FROM w),
n AS (SELECT store_id, local_day, ts, sum(d) AS d FROM e GROUP BY ALL),
r AS (SELECT *, sum(d) OVER (PARTITION BY store_id, local_day ORDER BY ts) AS lvl FROM n),
k AS (SELECT *, row_number() OVER (PARTITION BY store_id, local_day ORDER BY lvl DESC, ts) AS rk FROM r)
SELECT store_id, local_day, CAST(lvl AS BIGINT) AS peak_waiting, ts AS peak_at FROM k WHERE rk = 1
