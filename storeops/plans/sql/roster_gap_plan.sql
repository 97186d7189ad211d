WITH b AS (
  SELECT store_id, hour_start, CAST(hour_start AS DATE) AS d, isodow(hour_start) AS weekday, hour(hour_start) AS hour,
         coalesce(arrivals, 0) AS arrivals, coalesce(staff, 0) AS staff
  FROM ${hourly_ticket_arrivals} a FULL JOIN ${staff_coverage_hourly} s USING (store_id, hour_start)),
n AS (SELECT store_id, weekday, count(DISTINCT d) AS days FROM b GROUP BY ALL),
h AS (
  SELECT store_id, weekday, hour, sum(arrivals) AS a, sum(staff) AS s,
         count(DISTINCT CASE WHEN arrivals > 0 AND staff = 0 THEN d END) AS unstaffed_days
  FROM b GROUP BY ALL)
SELECT store_id, weekday, hour, days, a / days AS avg_arrivals, s / days AS avg_staff,
       CASE WHEN s > 0 THEN a / s END AS arrivals_per_staff, unstaffed_days
FROM h JOIN n USING (store_id, weekday)
