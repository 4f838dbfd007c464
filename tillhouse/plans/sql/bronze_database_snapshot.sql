WITH counted(source, key, row_count, passed_records) AS (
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
)
SELECT
    'bronze_' || source AS table_name,
    'postgresql' AS source_system,
    'valid_' || key AS rule,
    row_count,
    passed_records,
    row_count - passed_records AS failed_records
FROM counted
