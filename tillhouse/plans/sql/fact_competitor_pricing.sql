SELECT
    md5(concat_ws('|', scrape_id, competitor_id)) AS fact_competitor_key,
    date_key,
    md5(product_id) AS product_key,
    offers.* EXCLUDE (year, month, day),
    unit_price AS our_unit_price,
    round(current_price::DECIMAL - unit_price::DECIMAL, 2)::DOUBLE AS price_diff_sar,
    round((price_diff_sar / nullif(unit_price, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
        AS price_diff_pct,
    CASE sign(current_price - unit_price)
        WHEN -1 THEN 'We are more expensive' WHEN 1 THEN 'We are cheaper' ELSE 'Same price'
    END AS competitive_position
FROM silver_competitor_pricing AS offers
LEFT JOIN dim_date ON full_date = scrape_date
LEFT JOIN silver_products AS ours ON lower(ours.product_name) = lower(offers.product_name)
