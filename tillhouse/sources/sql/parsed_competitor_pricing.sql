SELECT
    CASE WHEN f[1] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[1] AS BIGINT) END AS scrape_id,
    CASE WHEN f[2] SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][01]\d:\d\d)'
        THEN try_cast(f[2] AS TIMESTAMPTZ) END AS scrape_timestamp,
    CASE WHEN f[3] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[3] AS DATE) END AS scrape_date,
    f[4] AS competitor_id,
    f[5] AS competitor_name,
    f[6] AS competitor_country,
    f[7] AS product_name,
    f[8] AS product_category,
    f[9] AS product_subcategory,
    CASE WHEN f[10] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[10] AS DOUBLE) END AS current_price,
    CASE WHEN f[11] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[11] AS DOUBLE) END AS original_price,
    CASE WHEN f[12] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[12] AS DOUBLE) END AS discount_percentage,
    f[13] AS currency,
    CASE WHEN f[14] SIMILAR TO 'true|false'
        THEN try_cast(f[14] AS BOOLEAN) END AS in_stock,
    CASE WHEN f[15] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[15] AS DOUBLE) END AS rating,
    CASE WHEN f[16] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[16] AS INTEGER) END AS review_count,
    year, month, day, line, line_id, file_path, arrived_at,
    len(f) <> 16
        OR (f[1] IS NOT NULL AND scrape_id IS NULL)
        OR (f[2] IS NOT NULL AND scrape_timestamp IS NULL)
        OR (f[3] IS NOT NULL AND scrape_date IS NULL)
        OR (f[10] IS NOT NULL AND current_price IS NULL)
        OR (f[11] IS NOT NULL AND original_price IS NULL)
        OR (f[12] IS NOT NULL AND discount_percentage IS NULL)
        OR (f[14] IS NOT NULL AND in_stock IS NULL)
        OR (f[15] IS NOT NULL AND rating IS NULL)
        OR (f[16] IS NOT NULL AND review_count IS NULL) AS malformed
FROM split_csv_lines
WHERE feed = 'competitor_pricing'
