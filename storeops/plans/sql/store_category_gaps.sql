WITH f AS (SELECT *, upper(trim(category, ' ')) AS cat FROM category_flash WHERE category IS NOT NULL),
a AS (SELECT store_id, cat AS category, sum(coalesce(merch_target, 0)) AS target,
             sum(coalesce(store_actual, 0)) + sum(coalesce(online_actual, 0)) AS sales
      FROM f GROUP BY store_id, cat),
g AS (SELECT *, target - sales AS gap FROM a WHERE target - sales > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY gap DESC, category) AS rank FROM g)
SELECT store_id, CAST(rank AS INTEGER) AS rank, category, target, sales, gap FROM r WHERE rank <= 10
