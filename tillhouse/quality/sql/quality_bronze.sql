WITH counted(source, key, tested, present) AS (
    SELECT 'customers', 'customer_id', count(*), count(customer_id)
    FROM customers
    UNION ALL
    SELECT 'products', 'product_id', count(*), count(product_id)
    FROM products
    UNION ALL
    SELECT 'stores', 'store_id', count(*), count(store_id)
    FROM stores
    UNION ALL
    SELECT 'sales_orders', 'order_id', count(*), count(order_id)
    FROM sales_orders
    UNION ALL
    SELECT 'payment_transactions', 'payment_id', count(*), count(payment_id)
    FROM payment_transactions
    UNION ALL
    SELECT 'shipping_details', 'shipping_id', count(*), count(shipping_id)
    FROM shipping_details
    UNION ALL
    SELECT 'inventory_movements', 'movement_id', count(*), count(movement_id)
    FROM inventory_movements
    UNION ALL
    SELECT 'product_reviews', 'review_id', count(*), count(review_id)
    FROM product_reviews
    UNION ALL
    SELECT 'ad_spend', 'date', count(*), count(date)
    FROM parsed_ad_spend
    UNION ALL
    SELECT 'competitor_pricing', 'scrape_id', count(*), count(scrape_id)
    FROM parsed_competitor_pricing
    UNION ALL
    SELECT 'payment_settlements', 'gateway_transaction_id', count(*), count(gateway_transaction_id)
    FROM parsed_payment_settlements
    UNION ALL
    SELECT 'supplier_invoices', 'invoice_number', count(*), count(invoice_number)
    FROM parsed_supplier_invoices
    UNION ALL
    SELECT 'return_requests', 'return_request_id', count(*), count(return_request_id)
    FROM parsed_return_requests
    UNION ALL
    SELECT 'shipping_manifests', 'scan_id', count(*), count(scan_id)
    FROM parsed_shipping_manifests
    UNION ALL
    SELECT 'exchange_rates', 'base_currency', count(*), count(base_currency)
    FROM parsed_exchange_rates
    UNION ALL
    SELECT 'social_media', 'post_id', count(*), count(post_id)
    FROM parsed_social_media
    UNION ALL
    SELECT 'push_notifications', 'notification_id', count(*), count(notification_id)
    FROM parsed_push_notifications
    UNION ALL
    SELECT 'clickstream', 'event_id', count(*), count(event_id)
    FROM clickstream
)
SELECT
    'bronze_' || source AS table_name,
    'valid_' || key AS rule,
    'warn' AS action,
    present AS passed_records,
    tested - present AS failed_records
FROM counted
