WITH today AS (
  SELECT st.*,
    CASE WHEN isodow((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR)) <= 5 THEN hours_weekday
         WHEN isodow((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR)) = 7 THEN hours_sunday ELSE hours_saturday END AS hours
  FROM stores st
  WHERE store_id IS NOT NULL AND hours_weekday IS NOT NULL AND hours_saturday IS NOT NULL
    AND hours_sunday IS NOT NULL AND manager_id IS NOT NULL AND manager_name IS NOT NULL AND brand IS NOT NULL),
tok AS (
  SELECT *, list_filter(regexp_extract_all(hours, '[0-9]+'), lambda x: length(x) = 2) AS tk
  FROM today WHERE NOT contains(hours, 'FECHADA')),
parsed AS (
  SELECT *, CASE WHEN len(tk) >= 4 THEN tk[1] || ':' || tk[2] END AS opens,
            CASE WHEN len(tk) >= 4 THEN tk[3] || ':' || tk[4] END AS closes
  FROM tok),
open_status AS (
  SELECT store_id, hours, opens, closes,
         coalesce(opens <= strftime((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR), '%H:%M') AND strftime((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR), '%H:%M') <= closes, false) AS is_open,
         brand, manager_id, manager_name
  FROM parsed),
duty AS (
  SELECT employee_id, store_id,
         count(DISTINCT CASE WHEN punch_time IS NOT NULL THEN punch_id END) AS punch_count
  FROM punches
  WHERE punch_date = strftime(CAST((TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS DATE), '%Y-%m-%d') AND company_id = 21
    AND employee_id IS NOT NULL AND store_id IS NOT NULL
  GROUP BY employee_id, store_id),
role_ids AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(trim(employee_id), '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS employee_id
  FROM roles WHERE role = 'Vendedor'),
sellers AS (
  SELECT employee_id, store_id, punch_count FROM duty
  WHERE punch_count % 2 = 1
    AND store_id IN (SELECT store_id FROM open_status WHERE is_open)
    AND employee_id IN (SELECT employee_id FROM role_ids WHERE employee_id IS NOT NULL))
SELECT * FROM sellers
