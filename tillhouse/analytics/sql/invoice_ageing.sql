WITH recomputed AS (
    SELECT
        invoice_number,
        supplier_id,
        round(quantity * unit_cost::DECIMAL, 2) AS net,
        round(net * 0.15, 2) AS vat,
        net + vat - coalesce(amount_paid::DECIMAL, 0) AS balance,
        invoice_date + CASE payment_terms WHEN 'Net30' THEN 30 WHEN 'Net60' THEN 60 ELSE 90 END
            AS due
    FROM silver_supplier_invoices
)
SELECT
    invoice_number,
    supplier_id,
    net::DOUBLE AS line_total,
    vat::DOUBLE AS vat_amount,
    (net + vat)::DOUBLE AS total_amount,
    if(balance < 0, 0, balance)::DOUBLE AS open_amount,
    due AS due_date,
    if(due > '2025-01-01', 0, DATE '2025-01-01' - due)::INTEGER AS days_overdue,
    CASE
        WHEN open_amount = 0 THEN 'settled'
        WHEN open_amount IS NULL OR days_overdue IS NULL THEN 'unknown'
        ELSE ['current', '1-30', '31-60', '61-90', '90+'][1 + least((days_overdue + 29) // 30, 4)]
    END AS bucket
FROM recomputed
