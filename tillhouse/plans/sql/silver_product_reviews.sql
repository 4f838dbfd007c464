SELECT *
FROM current_product_reviews
WHERE review_id IS NOT NULL
