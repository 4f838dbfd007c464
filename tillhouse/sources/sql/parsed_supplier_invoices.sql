SELECT
    f[1] AS invoice_number,
    CASE WHEN f[2] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[2] AS DATE) END AS invoice_date,
    CASE WHEN f[3] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[3] AS DATE) END AS due_date,
    f[4] AS supplier_id,
    f[5] AS supplier_name,
    f[6] AS contact_email,
    f[7] AS contact_phone,
    f[8] AS supplier_city,
    f[9] AS po_number,
    f[10] AS product_id,
    f[11] AS product_name,
    f[12] AS brand,
    CASE WHEN f[13] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[13] AS INTEGER) END AS quantity,
    CASE WHEN f[14] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[14] AS DOUBLE) END AS unit_cost,
    CASE WHEN f[15] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[15] AS DOUBLE) END AS line_total,
    CASE WHEN f[16] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[16] AS DOUBLE) END AS vat_amount,
    CASE WHEN f[17] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[17] AS DOUBLE) END AS total_amount,
    f[18] AS currency,
    f[19] AS payment_terms,
    f[20] AS status,
    CASE WHEN f[21] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[21] AS DOUBLE) END AS amount_paid,
    year, month, day, line, line_id, file_path, arrived_at,
    len(f) <> 21
        OR (f[2] IS NOT NULL AND invoice_date IS NULL)
        OR (f[3] IS NOT NULL AND due_date IS NULL)
        OR (f[13] IS NOT NULL AND quantity IS NULL)
        OR (f[14] IS NOT NULL AND unit_cost IS NULL)
        OR (f[15] IS NOT NULL AND line_total IS NULL)
        OR (f[16] IS NOT NULL AND vat_amount IS NULL)
        OR (f[17] IS NOT NULL AND total_amount IS NULL)
        OR (f[21] IS NOT NULL AND amount_paid IS NULL) AS malformed
FROM split_csv_lines
WHERE feed = 'supplier_invoices'
