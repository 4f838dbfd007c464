WITH timed AS (
    SELECT * FROM silver_clickstream WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
), items AS (
    SELECT session_id, product_id, max(event_timestamp) AS added_at
    FROM timed
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
), sessions AS (
    SELECT session_id, max(user_id) AS user_id, max(event_timestamp) AS last_event_at
    FROM timed
    GROUP BY ALL
)
SELECT
    session_id,
    user_id,
    last_event_at,
    list(product_id ORDER BY product_id) AS product_ids,
    round(coalesce(sum(unit_price::DECIMAL), 0), 2)::DOUBLE AS cart_value
FROM items
JOIN sessions USING (session_id)
LEFT JOIN silver_products USING (product_id)
WHERE last_event_at < '2025-01-01 05:30:00+00' AND NOT EXISTS (
    FROM timed
    WHERE timed.session_id = items.session_id AND event_timestamp >= added_at AND (
        event_type = 'checkout_complete'
        OR event_type = 'remove_from_cart' AND timed.product_id = items.product_id
    )
)
GROUP BY ALL
