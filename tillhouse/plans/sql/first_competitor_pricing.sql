-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    scrape_id::VARCHAR AS scrape_id,
    scrape_timestamp,
    scrape_date,
    trim(competitor_id, ' ') AS competitor_id,
    trim(competitor_name, ' ') AS competitor_name,
    upper(trim(competitor_country, ' ')) AS competitor_country,
    trim(product_name, ' ') AS product_name,
    trim(product_category, ' ') AS product_category,
    trim(product_subcategory, ' ') AS product_subcategory,
    current_price,
    original_price,
    discount_percentage,
    upper(trim(currency, ' ')) AS currency,
    in_stock,
    rating,
    review_count,
    year, month, day, arrived_at
FROM parsed_competitor_pricing AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY raw.scrape_id
    ORDER BY arrived_at, line_id
) = 1
