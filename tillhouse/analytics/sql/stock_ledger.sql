WITH months AS (
    SELECT
        product_id,
        store_id,
        strftime(movement_date, '%Y-%m') AS year_month,
        count(*) AS movements,
        coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS stock_in,
        coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS stock_out
    FROM silver_inventory_movements
    GROUP BY ALL
)
SELECT
    *,
    coalesce(sum(stock_in - stock_out) OVER earlier, 0)::BIGINT AS opening_balance,
    opening_balance + stock_in - stock_out AS closing_balance
FROM months
WINDOW earlier AS (
    PARTITION BY product_id, store_id
    ORDER BY year_month NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
