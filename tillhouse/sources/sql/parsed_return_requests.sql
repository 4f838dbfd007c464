SELECT
    f[1] AS return_request_id,
    f[2] AS order_id,
    f[3] AS customer_id,
    f[4] AS product_id,
    f[5] AS store_id,
    CASE WHEN f[6] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[6] AS DATE) END AS request_date,
    f[7] AS return_reason,
    f[8] AS status,
    CASE WHEN f[9] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[9] AS DOUBLE) END AS refund_amount,
    CASE WHEN f[10] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[10] AS DATE) END AS resolution_date,
    f[11] AS resolution_notes,
    CASE WHEN f[12] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[12] AS INTEGER) END AS return_quantity,
    year, month, day, line, line_id, file_path, arrived_at,
    len(f) <> 12
        OR (f[6] IS NOT NULL AND request_date IS NULL)
        OR (f[9] IS NOT NULL AND refund_amount IS NULL)
        OR (f[10] IS NOT NULL AND resolution_date IS NULL)
        OR (f[12] IS NOT NULL AND return_quantity IS NULL) AS malformed
FROM split_csv_lines
WHERE feed = 'return_requests'
