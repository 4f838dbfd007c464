SELECT
    CASE WHEN f[1] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[1] AS BIGINT) END AS scan_id,
    f[2] AS order_id,
    f[3] AS tracking_number,
    f[4] AS carrier,
    CASE WHEN f[5] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[5] AS DATE) END AS scan_date,
    f[6] AS scan_timestamp,
    f[7] AS event_type,
    f[8] AS scan_location,
    CASE WHEN f[9] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[9] AS DOUBLE) END AS weight_kg,
    f[10] AS customer_city,
    f[11] AS customer_region,
    year, month, day, line, line_id, file_path, arrived_at,
    len(f) <> 11
        OR (f[1] IS NOT NULL AND scan_id IS NULL)
        OR (f[5] IS NOT NULL AND scan_date IS NULL)
        OR (f[9] IS NOT NULL AND weight_kg IS NULL) AS malformed
FROM split_csv_lines
WHERE feed = 'shipping_manifests'
