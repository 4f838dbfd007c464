WITH totals AS (
    SELECT
        campaign_name,
        platform,
        strftime(date, '%Y-%m') AS year_month,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(conversions), 0)::BIGINT AS conversions,
        round(sum(spend_sar::DECIMAL), 2)::DOUBLE AS spend_sar,
        round(coalesce(sum(revenue_sar::DECIMAL), 0), 2)::DOUBLE AS revenue_sar
    FROM silver_ad_spend
    GROUP BY 1, 2, 3
)
SELECT
    *,
    round(if(spend_sar > 0, revenue_sar / spend_sar, 0)::DECIMAL(38, 10), 2)::DOUBLE AS roas,
    round(if(clicks > 0, spend_sar / clicks, 0)::DECIMAL(38, 10), 2)::DOUBLE AS cpc,
    round(if(impressions > 0, 1000 * spend_sar / impressions, 0)::DECIMAL(38, 10), 2)::DOUBLE AS cpm
FROM totals
