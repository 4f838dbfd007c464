WITH labelled AS (
    SELECT
        fact.*,
        coalesce(year_month, 'Unknown') AS year_month,
        coalesce(region_zone, 'Unknown') AS region_zone,
        coalesce(price_tier, 'Unknown') AS price_tier,
        coalesce(payment_type, 'Unknown') AS payment_type
    FROM fact_orders_unknown_members AS fact
    LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_stores USING (store_key)
    LEFT JOIN dim_products USING (product_key)
    LEFT JOIN dim_payment_method USING (payment_method_key)
)
SELECT
    CASE
        WHEN year_month IS NULL THEN 'total' WHEN region_zone IS NULL THEN 'month' ELSE 'detail'
    END AS level,
    year_month, region_zone, price_tier, payment_type,
    count(*) AS orders,
    count(DISTINCT customer_key) FILTER (customer_key <> '-1') AS customers,
    sum(is_refund)::BIGINT AS refunds,
    round(coalesce(sum(final_amount::DECIMAL), 0), 2)::DOUBLE AS revenue,
    round(coalesce(sum(estimated_profit::DECIMAL), 0), 2)::DOUBLE AS profit
FROM labelled
GROUP BY GROUPING SETS ((year_month, region_zone, price_tier, payment_type), (year_month), ())
HAVING count(*) > 0
