SELECT
    CASE WHEN f[1] SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(f[1] AS DATE) END AS date,
    f[2] AS campaign_name,
    f[3] AS campaign_type,
    f[4] AS campaign_category,
    f[5] AS platform,
    CASE WHEN f[6] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[6] AS INTEGER) END AS impressions,
    CASE WHEN f[7] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[7] AS INTEGER) END AS clicks,
    CASE WHEN f[8] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[8] AS DOUBLE) END AS spend_sar,
    CASE WHEN f[9] SIMILAR TO '[+-]?\d+'
        THEN try_cast(f[9] AS INTEGER) END AS conversions,
    CASE WHEN f[10] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[10] AS DOUBLE) END AS revenue_sar,
    CASE WHEN f[11] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[11] AS DOUBLE) END AS roas,
    CASE WHEN f[12] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[12] AS DOUBLE) END AS cpc,
    CASE WHEN f[13] SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast(f[13] AS DOUBLE) END AS cpm,
    f[14] AS currency,
    f[15] AS country,
    year, month, day, line, line_id, file_path, arrived_at,
    len(f) <> 15
        OR (f[1] IS NOT NULL AND date IS NULL)
        OR (f[6] IS NOT NULL AND impressions IS NULL)
        OR (f[7] IS NOT NULL AND clicks IS NULL)
        OR (f[8] IS NOT NULL AND spend_sar IS NULL)
        OR (f[9] IS NOT NULL AND conversions IS NULL)
        OR (f[10] IS NOT NULL AND revenue_sar IS NULL)
        OR (f[11] IS NOT NULL AND roas IS NULL)
        OR (f[12] IS NOT NULL AND cpc IS NULL)
        OR (f[13] IS NOT NULL AND cpm IS NULL) AS malformed
FROM split_csv_lines
WHERE feed = 'ad_spend'
