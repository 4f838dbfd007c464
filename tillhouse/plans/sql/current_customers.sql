-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    customer_id::VARCHAR AS customer_id,
    trim(customer_name, ' ') AS customer_name,
    lower(trim(email, ' ')) AS email,
    trim(phone, ' ') AS phone,
    trim(city, ' ') AS city,
    trim(region, ' ') AS region,
    created_at,
    updated_at
FROM customers AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.customer_id
    ORDER BY
        raw.updated_at DESC, trim(raw.customer_name, ' ') DESC, trim(raw.email, ' ') DESC,
        trim(raw.phone, ' ') DESC, trim(raw.city, ' ') DESC, trim(raw.region, ' ') DESC,
        raw.created_at DESC
) = 1
