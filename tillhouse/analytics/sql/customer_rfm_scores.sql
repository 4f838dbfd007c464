SELECT
    customer_id,
    max(order_date) AS last_order_date,
    (DATE '2025-01-01' - last_order_date::DATE)::INTEGER AS recency_days,
    count(order_id) AS total_orders,
    round(sum(final_amount::DECIMAL), 2)::DOUBLE AS total_spend,
    round(avg(final_amount::DECIMAL)::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value,
    1 + len([d FOR d IN [30, 90, 180, 365] IF recency_days <= d])::INTEGER AS recency_score,
    1 + len([n FOR n IN [10, 50, 100, 200] IF total_orders >= n])::INTEGER AS frequency_score,
    1 + len([s FOR s IN [1000, 5000, 20000, 50000] IF total_spend >= s])::INTEGER AS monetary_score,
    recency_score + frequency_score + monetary_score AS rfm_total
FROM silver_customers
LEFT JOIN silver_sales_orders USING (customer_id)
GROUP BY customer_id
