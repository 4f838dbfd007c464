SELECT
    feed AS source,
    b.row_count AS bronze_rows,
    s.row_count AS silver_rows,
    bronze_rows - silver_rows AS rows_filtered,
    (2000 * rows_filtered + bronze_rows) // nullif(2 * bronze_rows, 0) / 10 AS filter_pct,
    CASE
        WHEN bronze_rows = 0 THEN 'ALERT - No data'
        WHEN feed = 'competitor_pricing' AND rows_filtered > 0.8 * bronze_rows
            THEN 'EXPECTED - Strict price validation'
        WHEN rows_filtered > 0.5 * bronze_rows THEN 'ALERT - Excessive filtering'
        WHEN rows_filtered > 0.2 * bronze_rows THEN 'WARNING - High filter rate'
        ELSE 'NORMAL'
    END AS status
FROM feed_loads AS b
JOIN feed_loads AS s USING (feed)
WHERE b.layer = 'bronze' AND s.layer = 'silver'
