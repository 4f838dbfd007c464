SELECT
    date_trunc('hour', event_timestamp) AS hour_start,
    store_id,
    count(*) AS events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'checkout_complete') AS purchases,
    count(*) FILTER (received_at > event_timestamp + INTERVAL 1 HOUR) AS late_events
FROM distinct_clicks
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
