SELECT *
FROM current_stores
WHERE store_id IS NOT NULL
