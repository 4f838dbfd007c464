WITH days AS (
    SELECT unnest(generate_series(
        min(order_date)::DATE - 30, max(order_date)::DATE + 730, INTERVAL 1 DAY
    ))::DATE AS d
    FROM silver_sales_orders
)
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key,
    d AS full_date,
    year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter,
    month(d)::INTEGER AS month,
    day(d)::INTEGER AS day,
    dayofweek(d)::INTEGER + 1 AS day_of_week,
    dayofyear(d)::INTEGER AS day_of_year,
    weekofyear(d)::INTEGER AS week_of_year,
    strftime(d, '%B') AS month_name,
    strftime(d, '%b') AS month_short,
    strftime(d, '%A') AS day_name,
    strftime(d, '%a') AS day_short,
    'Q' || quarter(d) || '-' || year(d) AS quarter_label,
    strftime(d, '%Y-%m') AS year_month,
    year(d)::INTEGER AS fiscal_year,
    (dayname(d) IN ('Friday', 'Saturday'))::INTEGER AS is_weekend,
    1 - is_weekend AS is_weekday
FROM days
