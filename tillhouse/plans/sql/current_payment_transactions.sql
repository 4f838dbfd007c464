-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    payment_id::VARCHAR AS payment_id,
    order_id::VARCHAR AS order_id,
    lower(trim(payment_method, ' ')) AS payment_method,
    lower(trim(payment_gateway, ' ')) AS payment_gateway,
    amount,
    gateway_fee,
    net_amount,
    upper(trim(currency, ' ')) AS currency,
    lower(trim(payment_status, ' ')) AS payment_status,
    lower(trim(settlement_status, ' ')) AS settlement_status,
    trim(transaction_id, ' ') AS transaction_id,
    transaction_date,
    settlement_date,
    created_at,
    updated_at
FROM payment_transactions AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.payment_id
    ORDER BY
        raw.updated_at DESC, raw.order_id DESC, trim(raw.payment_method, ' ') DESC,
        trim(raw.payment_gateway, ' ') DESC, raw.amount DESC, raw.gateway_fee DESC,
        raw.net_amount DESC, trim(raw.currency, ' ') DESC, trim(raw.payment_status, ' ') DESC,
        trim(raw.settlement_status, ' ') DESC, trim(raw.transaction_id, ' ') DESC,
        raw.transaction_date DESC, raw.settlement_date DESC, raw.created_at DESC
) = 1
