WITH first_seen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at) AS rn FROM tickets)
  WHERE rn = 1)
SELECT store_id, date_trunc('hour', created_at - INTERVAL 3 HOUR) AS hour_start, count(*) AS arrivals
FROM first_seen WHERE store_id IS NOT NULL GROUP BY ALL
