-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    trim(gateway_transaction_id, ' ') AS gateway_transaction_id,
    merchant_order_id::VARCHAR AS merchant_order_id,
    lower(trim(payment_method, ' ')) AS payment_method,
    transaction_date,
    amount,
    upper(trim(currency, ' ')) AS currency,
    gateway_fee,
    net_amount,
    lower(trim(status, ' ')) AS status,
    settlement_date,
    lower(trim(gateway, ' ')) AS gateway,
    upper(trim(country, ' ')) AS country,
    year, month, day, arrived_at
FROM parsed_payment_settlements AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY trim(raw.gateway_transaction_id, ' ')
    ORDER BY arrived_at, line_id
) = 1
