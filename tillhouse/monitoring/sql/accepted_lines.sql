-- The feed and arrival time of every silver row that came from a landed line.
SELECT 'ad_spend' AS feed, arrived_at
FROM first_ad_spend WHERE date IS NOT NULL AND spend_sar > 0
UNION ALL
SELECT 'competitor_pricing' AS feed, arrived_at
FROM first_competitor_pricing WHERE scrape_id IS NOT NULL
UNION ALL
SELECT 'exchange_rates' AS feed, arrived_at
FROM first_exchange_rates WHERE date IS NOT NULL
UNION ALL
SELECT 'payment_settlements' AS feed, arrived_at
FROM first_payment_settlements WHERE gateway_transaction_id IS NOT NULL
UNION ALL
SELECT 'supplier_invoices' AS feed, arrived_at
FROM first_supplier_invoices WHERE invoice_number IS NOT NULL
UNION ALL
SELECT 'return_requests' AS feed, arrived_at
FROM first_return_requests WHERE return_request_id IS NOT NULL
UNION ALL
SELECT 'shipping_manifests' AS feed, arrived_at
FROM first_shipping_manifests WHERE scan_id IS NOT NULL
UNION ALL
SELECT 'social_media' AS feed, arrived_at
FROM first_social_media WHERE post_id IS NOT NULL
UNION ALL
SELECT 'push_notifications' AS feed, arrived_at
FROM first_push_notifications WHERE notification_id IS NOT NULL
