WITH dated AS (
    SELECT
        order_id,
        final_amount,
        strftime(order_date, '%Y-%m') AS year_month,
        count(*) OVER (PARTITION BY year_month) AS orders
    FROM silver_sales_orders
    WHERE order_date IS NOT NULL
)
SELECT
    year_month,
    return_reason,
    status,
    count(*) AS returns,
    orders,
    count(*) / orders AS return_rate,
    round(coalesce(sum(refund_amount::DECIMAL), 0), 2)::DOUBLE AS refunded,
    CASE WHEN sum(final_amount::DECIMAL) > 0 THEN refunded / sum(final_amount) END AS refund_ratio,
    avg(resolution_date - request_date) AS avg_days_to_resolve
FROM silver_return_requests
JOIN dated USING (order_id)
GROUP BY year_month, return_reason, status, orders
