-- The tables that serve the star schema and finance.
SELECT layer, table_name, row_count
FROM monitor_row_counts
WHERE regexp_replace(table_name, '^(bronze|silver)_', '') NOT IN (
    'supplier_invoices', 'return_requests', 'shipping_manifests', 'social_media',
    'push_notifications', 'clickstream', 'customer_segmentation', 'demand_forecasts'
)
