WITH expected AS (
    SELECT
        customer_id,
        segment,
        CASE
            WHEN segment = 'Champions' THEN 50 * frequency_score + 15
            WHEN segment = 'Loyal' THEN 30 * frequency_score + 10
            WHEN segment IN ('New', 'Promising') THEN 12.5
            WHEN segment IN ('At Risk', 'Cant Lose') THEN 10 * frequency_score + 5
            ELSE 3.5
        END AS yearly_orders
    FROM customer_segments
)
SELECT
    scores.*, customer_name, email, city, region, created_at AS customer_since, segment,
    coalesce(round(avg_order_value::DECIMAL * yearly_orders, 2), 150)::DOUBLE AS clv_12_months,
    (map {
        'Champions': 0.045, 'Loyal': 0.1, 'Potential Loyalist': 0.175, 'New': 0.3,
        'Promising': 0.3, 'Need Attention': 0.45, 'About to Sleep': 0.6, 'At Risk': 0.7,
        'Cant Lose': 0.525, 'Hibernating': 0.85
    })[segment]::DOUBLE AS churn_probability,
    floor(yearly_orders)::INTEGER AS predicted_annual_orders,
    DATE '2025-01-01' AS scoring_date
FROM customer_rfm_scores AS scores
JOIN silver_customers USING (customer_id)
JOIN expected USING (customer_id)
