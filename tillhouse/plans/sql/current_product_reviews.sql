-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    review_id::VARCHAR AS review_id,
    product_id::VARCHAR AS product_id,
    customer_id::VARCHAR AS customer_id,
    order_id::VARCHAR AS order_id,
    rating,
    trim(review_text, ' ') AS review_text,
    review_date,
    verified_purchase
FROM product_reviews AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.review_id
    ORDER BY
        raw.review_date DESC, raw.product_id DESC, raw.customer_id DESC, raw.order_id DESC,
        raw.rating DESC, trim(raw.review_text, ' ') DESC, raw.verified_purchase DESC
) = 1
