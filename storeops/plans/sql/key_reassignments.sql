WITH p AS (
  SELECT store_id, region_id FROM merchandise_sales
  UNION ALL SELECT store_id, region_id FROM service_sales
  UNION ALL SELECT store_id, region_id FROM category_flash),
c AS (SELECT store_id, region_id, count(*) AS n FROM p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, region_id) AS rk,
             count(*) OVER (PARTITION BY store_id) AS regions, sum(n) OVER (PARTITION BY store_id) AS total FROM c)
SELECT store_id, regions, region_id AS main_region_id, CAST(total - n AS BIGINT) AS rows_off
FROM r WHERE rk = 1 AND regions >= 2
