SELECT store_id, manager_id, upper(substr(w, 1, 1)) || lower(substr(w, 2)) AS first_name
FROM (SELECT store_id, manager_id, split_part(manager_name, ' ', 1) AS w FROM stores WHERE manager_name IS NOT NULL)
