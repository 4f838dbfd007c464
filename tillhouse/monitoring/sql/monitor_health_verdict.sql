WITH sizes(name, n) AS (
    SELECT 'bronze_sales_orders', count(*) FROM sales_orders
    UNION ALL SELECT 'silver_sales_orders', count(*) FROM silver_sales_orders
    UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
    UNION ALL SELECT 'bronze_clickstream', count(*) FROM clickstream
    UNION ALL SELECT 'silver_clickstream', count(*) FROM silver_clickstream
), updates(place, name, last_update) AS (
    SELECT 5, 'bronze_clickstream', max(received_at) FROM clickstream
    UNION ALL SELECT 6, 'bronze_sales_orders', max(updated_at) FROM sales_orders
), ages AS (
    SELECT
        *,
        date_diff('second', last_update, TIMESTAMPTZ '2025-01-01 06:00:00+00') AS seconds,
        round((seconds / 3600)::DECIMAL(38, 9), 1) AS hours
    FROM updates
), issues(place, issue) AS (
    SELECT place, 'EMPTY TABLE: ' || replace(name, 'fact_', 'gold.fact_')
    FROM sizes JOIN (
        VALUES (1, 'bronze_sales_orders'), (2, 'silver_sales_orders'), (3, 'fact_sales'),
            (4, 'bronze_clickstream')
    ) AS checked(place, name) USING (name)
    WHERE n = 0
    UNION ALL
    SELECT place, 'STALE DATA (>48h): ' || name || ' - ' || hours || 'h' FROM ages WHERE hours > 48
    UNION ALL
    SELECT place, format('LOW ROW COUNT: {} has {:,} rows (expected {:,})', name, n, minimum)
    FROM sizes JOIN (
        VALUES (7, 'fact_sales', 1000000), (8, 'bronze_clickstream', 1000000),
            (9, 'silver_clickstream', 900000)
    ) AS checked(place, name, minimum) USING (name)
    WHERE n < minimum / 2
    UNION ALL
    SELECT
        if(source = 'social_media', 10, 11),
        format('EXCESSIVE DQ FILTERING: {} - {:.1f}% filtered', source, filter_pct)
    FROM monitor_filter_rates
    WHERE source IN ('social_media', 'clickstream') AND 2 * rows_filtered > bronze_rows
), lists AS (
    SELECT
        (SELECT coalesce(list(issue ORDER BY place), []) FROM issues) AS critical_issues,
        (
            SELECT coalesce(
                list('Stale data (>24h): ' || name || ' - ' || hours || 'h' ORDER BY place), []
            )
            FROM ages
            WHERE hours > 24 AND hours <= 48
        ) AS warnings
)
SELECT
    if(len(critical_issues) > 0, 'FAIL', 'PASS') AS status,
    len(critical_issues)::INTEGER AS critical_count,
    len(warnings)::INTEGER AS warning_count,
    *
FROM lists
