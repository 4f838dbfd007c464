-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    order_id::VARCHAR AS order_id,
    customer_id::VARCHAR AS customer_id,
    store_id::VARCHAR AS store_id,
    product_id::VARCHAR AS product_id,
    order_date,
    lower(trim(order_status, ' ')) AS order_status,
    quantity,
    unit_price,
    discount_amount,
    total_amount,
    vat_amount,
    final_amount,
    lower(trim(shipping_method, ' ')) AS shipping_method,
    created_at,
    updated_at
FROM sales_orders AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.order_id
    ORDER BY
        raw.updated_at DESC, raw.customer_id DESC, raw.store_id DESC, raw.product_id DESC,
        raw.order_date DESC, trim(raw.order_status, ' ') DESC, raw.quantity DESC,
        raw.unit_price DESC, raw.discount_amount DESC, raw.total_amount DESC, raw.vat_amount DESC,
        raw.final_amount DESC, trim(raw.shipping_method, ' ') DESC, raw.created_at DESC
) = 1
