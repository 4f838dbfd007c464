WITH children(child_table, child_column, ids) AS (
    SELECT 'sales_orders', 'customer_id', list(customer_id) FROM silver_sales_orders
    UNION ALL SELECT 'sales_orders', 'product_id', list(product_id) FROM silver_sales_orders
    UNION ALL SELECT 'sales_orders', 'store_id', list(store_id) FROM silver_sales_orders
    UNION ALL SELECT 'payment_transactions', 'order_id', list(order_id)
        FROM silver_payment_transactions
    UNION ALL SELECT 'shipping_details', 'order_id', list(order_id) FROM silver_shipping_details
    UNION ALL SELECT 'inventory_movements', 'product_id', list(product_id)
        FROM silver_inventory_movements
    UNION ALL SELECT 'inventory_movements', 'store_id', list(store_id)
        FROM silver_inventory_movements
    UNION ALL SELECT 'product_reviews', 'product_id', list(product_id) FROM silver_product_reviews
    UNION ALL SELECT 'product_reviews', 'customer_id', list(customer_id) FROM silver_product_reviews
    UNION ALL SELECT 'product_reviews', 'order_id', list(order_id) FROM silver_product_reviews
    UNION ALL SELECT 'payment_settlements', 'merchant_order_id', list(merchant_order_id)
        FROM silver_payment_settlements
), parents(parent_column, parent_id) AS (
    SELECT 'customer_id', customer_id FROM silver_customers
    UNION ALL SELECT 'product_id', product_id FROM silver_products
    UNION ALL SELECT 'store_id', store_id FROM silver_stores
    UNION ALL SELECT 'order_id', order_id FROM silver_sales_orders
)
SELECT
    child_table,
    child_column,
    child_rows,
    child_rows - count(id) AS null_rows,
    count(id) FILTER (parent_id IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent_id IS NULL) AS orphan_keys
FROM (
    SELECT * EXCLUDE (ids), coalesce(len(ids), 0) AS child_rows, unnest(coalesce(ids, [NULL])) AS id
    FROM children
)
LEFT JOIN parents ON parent_column = replace(child_column, 'merchant_', '') AND parent_id = id
GROUP BY child_table, child_column, child_rows
