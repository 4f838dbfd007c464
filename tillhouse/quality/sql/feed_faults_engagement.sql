WITH counted AS (
    SELECT 'clickstream' AS feed, map {
        'missing_session': count(*) FILTER (session_id IS NULL),
        'missing_user_agent': count(*) FILTER (user_agent IS NULL),
        'bot': count(*) FILTER (lower(referrer) = 'bot/crawler'),
        'unknown_event': count(*) FILTER (
            event_type NOT IN ('page_view', 'search', 'product_view', 'add_to_cart',
            'remove_from_cart', 'checkout_start', 'checkout_complete')),
        'missing_product': count(*) FILTER (
            product_id IS NULL AND event_type IN ('product_view', 'add_to_cart', 'checkout_start',
            'checkout_complete', 'remove_from_cart')),
        'orphan_event': count(*) FILTER (
            session_id IN (SELECT session_id FROM silver_clickstream GROUP BY session_id HAVING
            count(*) FILTER (event_type = 'page_view') = 0))
    } AS faults, count(*) AS records
    FROM silver_clickstream
    UNION ALL
    SELECT 'social_media' AS feed, map {
        'missing_engagement': count(*) FILTER (likes IS NULL OR shares IS NULL),
        'negative_engagement': count(*) FILTER (least(likes, shares) < 0),
        'bot': count(*) FILTER (likes = 10000),
        'unknown_sentiment': count(*) FILTER (sentiment NOT IN ('positive', 'negative', 'neutral')),
        'unknown_language': count(*) FILTER (language NOT IN ('ar', 'en'))
    } AS faults, count(*) AS records
    FROM silver_social_media
    UNION ALL
    SELECT 'push_notifications' AS feed, map {
        'missing_token': count(*) FILTER (device_token IS NULL),
        'unknown_customer': count(*) FILTER (
            customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id::VARCHAR FROM
            customers WHERE customer_id IS NOT NULL)),
        'opened_undelivered': count(*) FILTER (opened AND delivery_status <> 'delivered'),
        'opened_before_sent': count(*) FILTER (opened_at < sent_at)
    } AS faults, count(*) AS records
    FROM silver_push_notifications
)
SELECT feed, fault, faults[fault] AS faulty_rows, records, faulty_rows / nullif(records, 0) AS share
FROM (SELECT *, unnest(map_keys(faults)) AS fault FROM counted)
