SELECT *
FROM current_products
WHERE product_id IS NOT NULL
