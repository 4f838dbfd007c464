-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    shipping_id::VARCHAR AS shipping_id,
    order_id::VARCHAR AS order_id,
    lower(trim(carrier, ' ')) AS carrier,
    trim(tracking_number, ' ') AS tracking_number,
    shipping_cost,
    lower(trim(shipping_status, ' ')) AS shipping_status,
    shipped_date,
    estimated_delivery,
    actual_delivery,
    trim(delivery_address, ' ') AS delivery_address,
    trim(delivery_city, ' ') AS delivery_city,
    trim(delivery_region, ' ') AS delivery_region,
    created_at,
    updated_at,
    (actual_delivery::DATE - shipped_date::DATE)::INTEGER AS delivery_days,
    coalesce(actual_delivery > estimated_delivery, false) AS is_late_delivery
FROM shipping_details AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.shipping_id
    ORDER BY
        raw.updated_at DESC, raw.order_id DESC, trim(raw.carrier, ' ') DESC,
        trim(raw.tracking_number, ' ') DESC, raw.shipping_cost DESC,
        trim(raw.shipping_status, ' ') DESC, raw.shipped_date DESC, raw.estimated_delivery DESC,
        raw.actual_delivery DESC, trim(raw.delivery_address, ' ') DESC,
        trim(raw.delivery_city, ' ') DESC, trim(raw.delivery_region, ' ') DESC,
        raw.created_at DESC
) = 1
