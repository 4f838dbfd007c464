-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    scan_id::VARCHAR AS scan_id,
    trim(order_id, ' ') AS order_id,
    trim(tracking_number, ' ') AS tracking_number,
    lower(trim(carrier, ' ')) AS carrier,
    scan_date,
    CASE WHEN trim(scan_timestamp, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][01]\d:\d\d)'
        THEN try_cast(trim(scan_timestamp, ' ') AS TIMESTAMPTZ) END AS scan_timestamp,
    lower(trim(event_type, ' ')) AS event_type,
    trim(scan_location, ' ') AS scan_location,
    weight_kg,
    trim(customer_city, ' ') AS customer_city,
    trim(customer_region, ' ') AS customer_region,
    year, month, day, arrived_at
FROM parsed_shipping_manifests AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY raw.scan_id
    ORDER BY arrived_at, line_id
) = 1
