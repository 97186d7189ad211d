SELECT store_id, division_id, region_id, category,
  CAST(sum(merch_target) AS DOUBLE) AS target,
  CAST(sum(store_actual) AS DOUBLE) AS store_sales,
  CAST(sum(online_actual) AS DOUBLE) AS online_sales,
  (TIMESTAMP '${as_of}' - INTERVAL 3 HOUR) AS refreshed_at
FROM category_flash
GROUP BY store_id, division_id, region_id, category
