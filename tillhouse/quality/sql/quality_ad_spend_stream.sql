WITH counted AS (
    SELECT 'silver_ad_spend' AS table_name, map {
        'date_not_null': count(*) FILTER (date IS NOT NULL),
        'spend_positive': count(*) FILTER (spend_sar > 0),
        'date_not_future': count(*) FILTER (date <= '2025-01-01'),
        'impressions_valid': count(*) FILTER (impressions >= 0),
        'clicks_valid': count(*) FILTER (clicks >= 0),
        'conversions_valid': count(*) FILTER (conversions >= 0),
        'clicks_lte_impressions': count(*) FILTER (impressions IS NULL OR clicks <= impressions),
        'platform_not_null': count(*) FILTER (platform IS NOT NULL),
        'campaign_not_null': count(*) FILTER (campaign_name IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM first_ad_spend
)
SELECT
    table_name,
    rule,
    if(rule IN ('date_not_null', 'spend_positive'), 'drop', 'warn') AS action,
    passes[rule] AS passed_records,
    tested - passes[rule] AS failed_records
FROM (SELECT *, unnest(map_keys(passes)) AS rule FROM counted)
