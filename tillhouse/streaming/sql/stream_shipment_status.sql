SELECT
    order_id,
    event_type AS status,
    carrier,
    scan_location AS location,
    scan_timestamp AS last_scan_at,
    min(scan_timestamp) FILTER (event_type = 'picked_up') OVER parcel AS picked_up_at,
    min(scan_timestamp) FILTER (event_type = 'delivered') OVER parcel AS delivered_at,
    count(*) OVER parcel AS scans
FROM silver_shipping_manifests
WHERE order_id IS NOT NULL AND scan_timestamp IS NOT NULL
WINDOW parcel AS (PARTITION BY order_id)
QUALIFY row_number() OVER (parcel ORDER BY scan_timestamp DESC, scan_id::BIGINT DESC) = 1
