SELECT
    product_id,
    store_id,
    count(*) AS order_count,
    (max(order_date)::DATE - min(order_date)::DATE)::INTEGER AS span_days,
    (200 * order_count + span_days) // nullif(2 * span_days, 0) / 100 AS avg_daily_demand
FROM silver_sales_orders
WHERE order_status <> 'cancelled'
GROUP BY product_id, store_id
