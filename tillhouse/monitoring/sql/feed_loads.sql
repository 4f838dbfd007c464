-- Rows and last arrival of each feed in bronze and silver, also of an empty one.
WITH loaded(layer, feed, arrived_at) AS (
    SELECT 'bronze', feed, arrived_at FROM delivered_lines
    UNION ALL SELECT 'silver', feed, arrived_at FROM accepted_lines
    UNION ALL SELECT 'bronze', 'clickstream', received_at FROM clickstream
    UNION ALL SELECT 'silver', 'clickstream', received_at FROM distinct_clicks
), feeds AS (
    SELECT unnest([
        'ad_spend', 'competitor_pricing', 'exchange_rates', 'payment_settlements',
        'supplier_invoices', 'return_requests', 'shipping_manifests', 'social_media',
        'push_notifications', 'clickstream'
    ]) AS feed
)
SELECT layer, feed, count(arrived_at) AS row_count, max(arrived_at) AS last_update
FROM (SELECT feed, unnest(['bronze', 'silver']) AS layer FROM feeds)
LEFT JOIN loaded USING (layer, feed)
GROUP BY layer, feed
