SELECT * EXCLUDE (arrived_at)
FROM first_shipping_manifests
WHERE scan_id IS NOT NULL
