WITH firsts AS (
  SELECT ticket_id, store_id, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at) AS rn FROM tickets)
  WHERE rn = 1),
a AS (SELECT store_id, created_at FROM firsts WHERE store_id IS NOT NULL),
l AS (SELECT *, lag(created_at) OVER (PARTITION BY store_id ORDER BY created_at) AS prev FROM a),
s AS (SELECT *, CASE WHEN prev IS NULL OR date_diff('microsecond', prev, created_at) >= 30 * 60000000 THEN 1 ELSE 0 END AS st FROM l),
n AS (SELECT *, sum(st) OVER (PARTITION BY store_id ORDER BY created_at, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT store_id, min(created_at) AS session_start, max(created_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS arrivals
FROM n GROUP BY store_id, sid
