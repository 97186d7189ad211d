WITH snapshots AS (SELECT DISTINCT * FROM tickets),
marked AS (
  SELECT *, CASE WHEN lag(exported_at) OVER w IS NULL
      OR (store_id, status, customer_name, created_at, started_at, finished_at) IS DISTINCT FROM
         (lag(store_id) OVER w, lag(status) OVER w, lag(customer_name) OVER w,
          lag(created_at) OVER w, lag(started_at) OVER w, lag(finished_at) OVER w)
      THEN 1 ELSE 0 END AS opens
  FROM snapshots WINDOW w AS (PARTITION BY ticket_id ORDER BY exported_at)
),
numbered AS (SELECT *, CAST(sum(opens) OVER (PARTITION BY ticket_id ORDER BY exported_at) AS BIGINT) AS version FROM marked),
spans AS (SELECT ticket_id, version, min(exported_at) AS valid_from, count(*) AS snapshots FROM numbered GROUP BY ALL)
SELECT n.ticket_id, n.version, store_id, status, customer_name, created_at, started_at, finished_at,
       valid_from, lead(valid_from) OVER (PARTITION BY n.ticket_id ORDER BY n.version) AS valid_to, snapshots
FROM numbered n JOIN spans s ON n.ticket_id = s.ticket_id AND n.version = s.version AND n.exported_at = s.valid_from
