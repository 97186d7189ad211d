WITH d AS (
  SELECT store_id, 'weekday' AS day_type, hours_weekday AS hours FROM stores
  UNION ALL SELECT store_id, 'saturday', hours_saturday FROM stores
  UNION ALL SELECT store_id, 'sunday', hours_sunday FROM stores),
t AS (SELECT *, list_filter(regexp_extract_all(hours, '[0-9]+'), lambda x: length(x) = 2) AS tk FROM d)
SELECT store_id, day_type, hours,
  CASE WHEN hours IS NULL THEN 'missing'
       WHEN len(tk) < 4 THEN 'unparsed'
       ELSE 'not_after_open' END AS problem
FROM t
WHERE hours IS NULL
   OR (NOT contains(upper(hours), 'FECHADA')
       AND (len(tk) < 4 OR tk[3] || ':' || tk[4] <= tk[1] || ':' || tk[2]))
