WITH ads AS (
    SELECT
        strftime(date, '%Y-%m') AS period,
        campaign_category AS name,
        sum(spend_sar::DECIMAL) AS spend,
        sum(revenue_sar::DECIMAL) AS claimed
    FROM silver_ad_spend
    GROUP BY 1, 2
), sold AS (
    SELECT
        strftime(order_date, '%Y-%m') AS period,
        lower(category) AS name,
        count(*) AS n,
        sum(final_amount::DECIMAL) AS booked
    FROM silver_sales_orders
    LEFT JOIN silver_products USING (product_id)
    WHERE order_date IS NOT NULL AND order_status <> 'cancelled'
    GROUP BY 1, 2
)
SELECT
    coalesce(ads.period, sold.period) AS year_month,
    coalesce(ads.name, sold.name) AS category,
    round(coalesce(spend, 0), 2)::DOUBLE AS spend_sar,
    round(coalesce(claimed, 0), 2)::DOUBLE AS claimed_revenue,
    coalesce(n, 0) AS orders,
    round(coalesce(booked, 0), 2)::DOUBLE AS booked_revenue,
    CASE WHEN booked_revenue > 0 THEN spend_sar / booked_revenue END AS spend_share
FROM ads
FULL JOIN sold ON ads.period = sold.period AND ads.name IS NOT DISTINCT FROM sold.name
