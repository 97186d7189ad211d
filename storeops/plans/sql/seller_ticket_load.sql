WITH chats AS (
  SELECT c.employee_id, t.* FROM ${ticket_state_merge} t
  JOIN (SELECT DISTINCT ticket_id, employee_id FROM chat_claims WHERE employee_id IS NOT NULL) c USING (ticket_id)),
s AS (
  SELECT employee_id, CAST(started_at - INTERVAL 3 HOUR AS DATE) AS local_day, count(*) AS started,
         sum(epoch_us(started_at) - epoch_us(created_at)) / 60000000.0 AS wait_min
  FROM chats WHERE started_at IS NOT NULL GROUP BY ALL),
f AS (
  SELECT employee_id, CAST(finished_at - INTERVAL 3 HOUR AS DATE) AS local_day, count(*) AS finished,
         coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)), 0) / 60000000.0 AS handle_min
  FROM chats WHERE finished_at IS NOT NULL GROUP BY ALL),
p AS (
  SELECT DISTINCT employee_id, TRY_CAST(punch_date AS DATE) AS local_day FROM punches
  WHERE company_id = 21 AND employee_id IS NOT NULL AND store_id IS NOT NULL AND punch_time IS NOT NULL
    AND regexp_full_match(punch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(punch_date AS DATE) IS NOT NULL),
r AS (SELECT DISTINCT TRY_CAST(regexp_replace(trim(employee_id), '\.0$', '') AS BIGINT) AS employee_id FROM roles WHERE role = 'Vendedor'),
k AS (
  SELECT employee_id, local_day FROM s UNION SELECT employee_id, local_day FROM f
  UNION SELECT employee_id, local_day FROM p SEMI JOIN r USING (employee_id))
SELECT employee_id, local_day, (employee_id, local_day) IN (SELECT (employee_id, local_day) FROM p) AS clocked_in,
       coalesce(started, 0) AS started, coalesce(finished, 0) AS finished,
       coalesce(wait_min, 0) AS wait_min, coalesce(handle_min, 0) AS handle_min
FROM k LEFT JOIN s USING (employee_id, local_day) LEFT JOIN f USING (employee_id, local_day)
