WITH latest AS (
    SELECT DISTINCT ON (name, competitor_id)
        lower(product_name) AS name, competitor_id, current_price
    FROM silver_competitor_pricing
    WHERE competitor_id IS NOT NULL AND scrape_timestamp IS NOT NULL AND current_price > 0
    ORDER BY scrape_timestamp DESC, scrape_id::BIGINT DESC
)
SELECT
    product_id,
    unit_price AS our_unit_price,
    count(competitor_id) AS competitors,
    count(*) FILTER (current_price < unit_price) AS cheaper,
    count(*) FILTER (current_price > unit_price) AS dearer,
    min(current_price) AS lowest_price,
    first(competitor_id ORDER BY current_price, competitor_id) AS lowest_competitor_id
FROM silver_products
LEFT JOIN latest ON name = lower(product_name)
GROUP BY product_id, unit_price
