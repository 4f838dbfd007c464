SELECT * EXCLUDE (arrived_at)
FROM first_supplier_invoices
WHERE invoice_number IS NOT NULL
