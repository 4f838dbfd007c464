-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    store_id::VARCHAR AS store_id,
    trim(store_name, ' ') AS store_name,
    trim(city, ' ') AS city,
    trim(region, ' ') AS region,
    lower(trim(store_type, ' ')) AS store_type,
    created_at,
    updated_at
FROM stores AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.store_id
    ORDER BY
        raw.updated_at DESC, trim(raw.store_name, ' ') DESC, trim(raw.city, ' ') DESC,
        trim(raw.region, ' ') DESC, trim(raw.store_type, ' ') DESC, raw.created_at DESC
) = 1
