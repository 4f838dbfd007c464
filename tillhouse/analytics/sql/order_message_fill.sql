SELECT
    order_id,
    customer_id,
    replace(
        replace('How is your {product} from {store}? Let {store} know.', '{store}', store_name),
        '{product}',
        product_name
    ) AS message
FROM silver_sales_orders
LEFT JOIN silver_stores USING (store_id)
LEFT JOIN silver_products USING (product_id)
WHERE order_status = 'delivered'
