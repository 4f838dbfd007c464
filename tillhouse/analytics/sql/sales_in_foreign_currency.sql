SELECT
    store_id,
    strftime(date, '%Y-%m') AS year_month,
    target_currency,
    count(*) AS orders,
    count(*) - count(exchange_rate) AS unconverted_orders,
    round(sum(final_amount::DECIMAL), 2)::DOUBLE AS revenue_sar,
    sum(final_amount * exchange_rate) AS revenue_converted
FROM silver_sales_orders
JOIN exchange_rate_calendar ON date = order_date::DATE
WHERE final_amount IS NOT NULL
GROUP BY 1, 2, 3
