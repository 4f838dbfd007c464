WITH days AS (
    SELECT
        product_id,
        current_stock::BIGINT - coalesce(reserved_stock, 0) AS available,
        coalesce(reorder_level, 0) AS level,
        cost_price,
        DATE '2025-01-01' + unnest(range(90))::INTEGER AS forecast_date
    FROM silver_products
), demand AS (
    SELECT product_id, forecast_date, sum(predicted_demand::DECIMAL) AS units
    FROM demand_forecasts
    GROUP BY ALL
), running AS (
    SELECT *, coalesce(sum(units) OVER (PARTITION BY product_id ORDER BY forecast_date), 0) AS sold
    FROM days LEFT JOIN demand USING (product_id, forecast_date)
)
SELECT
    product_id,
    available,
    max(sold)::DOUBLE AS forecast_units,
    min(forecast_date) FILTER (available - sold <= level) AS reorder_date,
    min(forecast_date) FILTER (available - sold <= 0) AS stockout_date,
    if(available IS NULL, NULL, greatest(ceil(max(sold) + level - available), 0))::BIGINT
        AS order_quantity,
    round(order_quantity * cost_price::DECIMAL, 2)::DOUBLE AS order_cost
FROM running
GROUP BY product_id, available, level, cost_price
