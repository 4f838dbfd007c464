-- One normalised row per storefront event, with the time it was received.
SELECT
    event_id,
    trim(session_id, ' ') AS session_id,
    trim(user_id, ' ') AS user_id,
    lower(trim(event_type, ' ')) AS event_type,
    CASE WHEN trim(event_timestamp, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][01]\d:\d\d)'
        THEN try_cast(trim(event_timestamp, ' ') AS TIMESTAMPTZ) END AS event_timestamp,
    trim(page_url, ' ') AS page_url,
    trim(product_id, ' ') AS product_id,
    trim(store_id, ' ') AS store_id,
    lower(trim(device_type, ' ')) AS device_type,
    trim(user_agent, ' ') AS user_agent,
    trim(referrer, ' ') AS referrer,
    year, month, day, received_at
FROM (SELECT DISTINCT * FROM clickstream)
