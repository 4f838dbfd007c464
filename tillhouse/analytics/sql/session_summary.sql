SELECT
    session_id,
    first(device_type ORDER BY event_timestamp NULLS LAST, event_id) AS device_type,
    first(lower(referrer) ORDER BY event_timestamp NULLS LAST, event_id) AS referrer,
    count(*) AS events,
    coalesce(max(list_position(
        ['page_view', 'product_view', 'add_to_cart', 'checkout_start', 'checkout_complete'],
        event_type
    )), 0) AS depth,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    bool_or(lower(referrer) = 'bot/crawler') IS TRUE AS is_bot,
    bool_or(event_type = 'page_view') IS NOT TRUE AS is_orphan
FROM silver_clickstream
WHERE session_id IS NOT NULL
GROUP BY session_id
