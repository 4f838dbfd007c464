SELECT
    product_id,
    product_name,
    count(review_id) AS reviews,
    count(*) FILTER (rating = 1) AS stars_1,
    count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3,
    count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5,
    reviews - count(*) FILTER (rating BETWEEN 1 AND 5) AS invalid_ratings,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
    count(*) FILTER (verified_purchase) AS verified_reviews,
    verified_reviews / nullif(reviews, 0) AS verified_share
FROM silver_products FULL JOIN silver_product_reviews USING (product_id)
GROUP BY product_id, product_name
