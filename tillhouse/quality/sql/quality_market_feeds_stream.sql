WITH counted AS (
    SELECT 'silver_competitor_pricing' AS table_name, map {
        'pk_not_null': count(*) FILTER (scrape_id IS NOT NULL),
        'price_positive': count(*) FILTER (current_price > 0),
        'original_price_valid': count(*) FILTER (coalesce(original_price > 0, true)),
        'discount_valid': count(*) FILTER (coalesce(discount_percentage BETWEEN 0 AND 100, true)),
        'competitor_not_null': count(*) FILTER (competitor_name IS NOT NULL),
        'product_not_null': count(*) FILTER (product_name IS NOT NULL),
        'scrape_date_valid': count(*) FILTER (scrape_date <= '2025-01-01'),
        'rating_valid': count(*) FILTER (coalesce(rating BETWEEN 0 AND 5, true))
    } AS passes, count(*) AS tested
    FROM first_competitor_pricing
    UNION ALL
    SELECT 'silver_exchange_rates' AS table_name, map {
        'date_not_null': count(*) FILTER (date IS NOT NULL),
        'date_not_future': count(*) FILTER (date <= '2025-01-01'),
        'rate_positive': count(*) FILTER (exchange_rate > 0),
        'inverse_valid': count(*) FILTER (coalesce(inverse_rate > 0, true)),
        'base_not_null': count(*) FILTER (base_currency IS NOT NULL),
        'target_not_null': count(*) FILTER (target_currency IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM first_exchange_rates
)
SELECT
    table_name,
    rule,
    if(rule IN ('pk_not_null', 'date_not_null'), 'drop', 'warn') AS action,
    passes[rule] AS passed_records,
    tested - passes[rule] AS failed_records
FROM (SELECT *, unnest(map_keys(passes)) AS rule FROM counted)
