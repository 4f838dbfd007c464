SELECT
    f[1] AS gateway_transaction_id,
    CASE WHEN f[2] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[2] AS BIGINT) END AS merchant_order_id,
    f[3] AS payment_method,
    CASE WHEN f[4] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[4] AS DATE) END AS transaction_date,
    CASE WHEN f[5] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[5] AS DOUBLE) END AS amount,
    f[6] AS currency,
    CASE WHEN f[7] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[7] AS DOUBLE) END AS gateway_fee,
    CASE WHEN f[8] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[8] AS DOUBLE) END AS net_amount,
    f[9] AS status,
    CASE WHEN f[10] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[10] AS DATE) END AS settlement_date,
    f[11] AS gateway,
    f[12] AS country,
    year, month, day, line, line_id, file_path, arrived_at,
    len(f) <> 12
        OR (f[2] IS NOT NULL AND merchant_order_id IS NULL)
        OR (f[4] IS NOT NULL AND transaction_date IS NULL)
        OR (f[5] IS NOT NULL AND amount IS NULL)
        OR (f[7] IS NOT NULL AND gateway_fee IS NULL)
        OR (f[8] IS NOT NULL AND net_amount IS NULL)
        OR (f[10] IS NOT NULL AND settlement_date IS NULL) AS malformed
FROM split_csv_lines
WHERE feed = 'payment_settlements'
