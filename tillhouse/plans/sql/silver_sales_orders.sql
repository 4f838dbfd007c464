SELECT *
FROM current_sales_orders
WHERE order_id IS NOT NULL
