WITH counted AS (
    SELECT 'supplier_invoices' AS feed, map {
        'missing_po': count(*) FILTER (po_number IS NULL),
        'bad_email': count(*) FILTER (
            contact_email LIKE '%.invalid' OR contact_email NOT SIMILAR TO
            '[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}'),
        'wrong_total': count(*) FILTER (
            abs(total_amount::DECIMAL - line_total::DECIMAL - vat_amount::DECIMAL) > 0.02),
        'wrong_vat': count(*) FILTER (abs(vat_amount::DECIMAL - line_total::DECIMAL * 0.15) > 0.02),
        'due_before_invoice': count(*) FILTER (due_date < invoice_date),
        'overpaid': count(*) FILTER (amount_paid > total_amount),
        'unknown_status': count(*) FILTER (
            status NOT IN ('paid', 'pending', 'overdue', 'partially_paid'))
    } AS faults, count(*) AS records
    FROM silver_supplier_invoices
    UNION ALL
    SELECT 'return_requests' AS feed, map {
        'missing_reason': count(*) FILTER (return_reason IS NULL),
        'negative_refund': count(*) FILTER (refund_amount < 0),
        'resolved_before_request': count(*) FILTER (resolution_date < request_date),
        'unknown_status': count(*) FILTER (
            status NOT IN ('refunded', 'completed', 'approved', 'requested', 'rejected'))
    } AS faults, count(*) AS records
    FROM silver_return_requests
    UNION ALL
    SELECT 'shipping_manifests' AS feed, map {
        'missing_tracking': count(*) FILTER (tracking_number IS NULL),
        'bad_weight': count(*) FILTER (weight_kg <= 0 OR weight_kg > 15),
        'unknown_event': count(*) FILTER (
            event_type NOT IN ('picked_up', 'in_transit', 'out_for_delivery', 'delivered',
            'failed_attempt', 'returned')),
        'weight_conflict': count(*) FILTER (
            order_id IN (SELECT order_id FROM silver_shipping_manifests GROUP BY order_id HAVING
            count(DISTINCT weight_kg) > 1))
    } AS faults, count(*) AS records
    FROM silver_shipping_manifests
)
SELECT feed, fault, faults[fault] AS faulty_rows, records, faulty_rows / nullif(records, 0) AS share
FROM (SELECT *, unnest(map_keys(faults)) AS fault FROM counted)
