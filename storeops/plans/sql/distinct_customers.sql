WITH cur AS (
  SELECT ticket_id, store_id, status, customer_name, created_at, started_at, finished_at, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) AS rn FROM tickets)
  WHERE rn = 1),
c AS (SELECT store_id, CAST(created_at - INTERVAL 3 HOUR AS DATE) AS local_day,
        nullif(upper(regexp_replace(regexp_replace(customer_name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')), '') AS who
      FROM cur WHERE store_id IS NOT NULL)
SELECT store_id, local_day, count(*) AS tickets, count(DISTINCT who) AS customers FROM c GROUP BY ALL
