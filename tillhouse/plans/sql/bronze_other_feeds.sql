WITH landed(feed, year, month, malformed, keyless, arrived_at) AS (
    SELECT 'supplier_invoices', year, month, malformed, invoice_number IS NULL, arrived_at
    FROM parsed_supplier_invoices
    UNION ALL
    SELECT 'return_requests', year, month, malformed, return_request_id IS NULL, arrived_at
    FROM parsed_return_requests
    UNION ALL
    SELECT 'shipping_manifests', year, month, malformed, scan_id IS NULL, arrived_at
    FROM parsed_shipping_manifests
    UNION ALL
    SELECT 'social_media', year, month, malformed, post_id IS NULL, arrived_at
    FROM parsed_social_media
    UNION ALL
    SELECT 'push_notifications', year, month, malformed, notification_id IS NULL, arrived_at
    FROM parsed_push_notifications
    UNION ALL
    SELECT 'clickstream', year, month, false, event_id IS NULL, received_at
    FROM clickstream
)
SELECT
    feed,
    year,
    month,
    count(*) AS row_count,
    count(*) FILTER (malformed) AS malformed_rows,
    count(*) FILTER (keyless) AS null_keys,
    max(arrived_at) AS last_arrival
FROM landed
GROUP BY ALL
