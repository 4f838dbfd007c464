-- A quotient is cast to a decimal before it is rounded, so that its binary error decides no tie.
SELECT
    md5(product_id) AS product_key,
    * EXCLUDE (profit_margin_pct) RENAME (created_at AS listed_at, updated_at AS last_updated),
    round(profit_margin_pct::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct,
    CASE
        WHEN unit_price < 100 THEN 'Budget'
        WHEN unit_price < 500 THEN 'Mid-Range'
        WHEN unit_price < 2000 THEN 'Premium'
        ELSE 'Luxury'
    END AS price_tier,
    CASE
        WHEN current_stock <= 0 THEN 'Out of Stock'
        WHEN current_stock <= reorder_level THEN 'Low Stock'
        ELSE 'In Stock'
    END AS stock_status
FROM silver_products
