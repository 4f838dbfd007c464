WITH stocked AS (
    SELECT
        product_id, product_name, category,
        unnest((SELECT list(store_id) FROM silver_stores)) AS store_id
    FROM silver_products
), days AS (
    SELECT *, DATE '2025-01-01' + unnest(range(90))::INTEGER AS forecast_date FROM stocked
), figures AS (
    SELECT
        days.*, store_name, city AS store_city, region AS store_region,
        coalesce(avg_daily_demand, 1.5)::DECIMAL(18, 2) AS history,
        CASE
            WHEN forecast_date BETWEEN '2025-02-28' AND '2025-03-29' THEN 1.75
            WHEN dayname(forecast_date) IN ('Friday', 'Saturday') THEN 0.75
            ELSE 1.00
        END AS season,
        CASE
            WHEN category IN ('Food', 'Grocery', 'Personal Care') THEN 1.3
            WHEN category IN ('Electronics', 'Fashion') THEN 1.1
            ELSE 1.0
        END AS boost,
        round(history * season * boost, 1) AS demand,
        round(0.25 * demand, 1) AS deviation
    FROM days
    JOIN silver_stores USING (store_id)
    LEFT JOIN historical_demand USING (product_id, store_id)
)
SELECT
    * EXCLUDE (history, season, boost, demand, deviation),
    demand::DOUBLE AS predicted_demand,
    round(greatest(demand - 1.96 * deviation, 0), 1)::DOUBLE AS lower_bound,
    round(demand + 1.96 * deviation, 1)::DOUBLE AS upper_bound,
    0.95::DOUBLE AS confidence_level,
    deviation::DOUBLE AS prediction_std,
    history::DOUBLE AS historical_avg_demand,
    season::DOUBLE AS season_factor,
    boost::DOUBLE AS category_boost,
    DATE '2024-12-28' AS training_date,
    year(forecast_date)::INTEGER AS year,
    month(forecast_date)::INTEGER AS month,
    day(forecast_date)::INTEGER AS day
FROM figures
