WITH taken AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_order
    FROM silver_sales_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_status != 'cancelled'
), months AS (
    SELECT
        strftime(first_order, '%Y-%m') AS cohort_month,
        date_diff('month', first_order::DATE, order_date::DATE)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers,
        count(*) AS orders,
        round(coalesce(sum(final_amount::DECIMAL), 0), 2)::DOUBLE AS revenue
    FROM taken
    GROUP BY ALL
)
SELECT
    *,
    max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_customers,
    active_customers / cohort_customers AS retention_rate,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_customers
        AS value_per_customer
FROM months
