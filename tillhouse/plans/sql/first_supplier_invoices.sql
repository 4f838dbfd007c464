-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    trim(invoice_number, ' ') AS invoice_number,
    invoice_date,
    due_date,
    trim(supplier_id, ' ') AS supplier_id,
    trim(supplier_name, ' ') AS supplier_name,
    lower(trim(contact_email, ' ')) AS contact_email,
    trim(contact_phone, ' ') AS contact_phone,
    trim(supplier_city, ' ') AS supplier_city,
    trim(po_number, ' ') AS po_number,
    trim(product_id, ' ') AS product_id,
    trim(product_name, ' ') AS product_name,
    trim(brand, ' ') AS brand,
    quantity,
    unit_cost,
    line_total,
    vat_amount,
    total_amount,
    upper(trim(currency, ' ')) AS currency,
    trim(payment_terms, ' ') AS payment_terms,
    lower(trim(status, ' ')) AS status,
    amount_paid,
    year, month, arrived_at
FROM parsed_supplier_invoices AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY trim(raw.invoice_number, ' ')
    ORDER BY arrived_at, line_id
) = 1
