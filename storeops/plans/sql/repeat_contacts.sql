WITH c AS (
  SELECT ticket_id, store_id, created_at, finished_at, nullif(upper(regexp_replace(regexp_replace(customer_name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')), '') AS who
  FROM ${ticket_state_merge} WHERE store_id IS NOT NULL),
k AS (SELECT * FROM c WHERE who IS NOT NULL),
f AS (
  SELECT store_id, CAST(finished_at - INTERVAL 3 HOUR AS DATE) AS local_day, EXISTS (
           SELECT 1 FROM k n WHERE n.store_id = k.store_id AND n.who = k.who AND n.ticket_id <> k.ticket_id
             AND n.created_at > k.finished_at AND n.created_at <= k.finished_at + INTERVAL 7 DAY) AS again
  FROM k WHERE finished_at IS NOT NULL)
SELECT store_id, local_day, count(*) AS finished, count(*) FILTER (WHERE again) AS repeated,
       100.0::DOUBLE * count(*) FILTER (WHERE again) / count(*) AS repeat_pct
FROM f GROUP BY ALL
