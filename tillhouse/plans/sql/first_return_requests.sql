-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    trim(return_request_id, ' ') AS return_request_id,
    trim(order_id, ' ') AS order_id,
    trim(customer_id, ' ') AS customer_id,
    trim(product_id, ' ') AS product_id,
    trim(store_id, ' ') AS store_id,
    request_date,
    lower(trim(return_reason, ' ')) AS return_reason,
    lower(trim(status, ' ')) AS status,
    refund_amount,
    resolution_date,
    trim(resolution_notes, ' ') AS resolution_notes,
    return_quantity,
    year, month, day, arrived_at
FROM parsed_return_requests AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY trim(raw.return_request_id, ' ')
    ORDER BY arrived_at, line_id
) = 1
