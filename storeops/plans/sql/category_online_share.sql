WITH f AS (SELECT *, upper(trim(category, ' ')) AS cat FROM category_flash WHERE category IS NOT NULL),
a AS (SELECT region_id, cat AS category, sum(coalesce(merch_target, 0)) AS target,
             sum(coalesce(store_actual, 0)) AS store_sales, sum(coalesce(online_actual, 0)) AS online_sales
      FROM f GROUP BY region_id, cat)
SELECT *, CASE WHEN store_sales + online_sales <> 0 THEN CAST(online_sales AS DOUBLE) / CAST(store_sales + online_sales AS DOUBLE) END AS online_share,
  CASE WHEN target <> 0 THEN 100.0 * CAST(store_sales + online_sales AS DOUBLE) / CAST(target AS DOUBLE) END AS attainment_pct
FROM a
