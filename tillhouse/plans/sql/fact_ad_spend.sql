SELECT
    md5(concat_ws('|', date, campaign_name, platform, country)) AS fact_ad_spend_key,
    date_key,
    ads.* EXCLUDE (year, month, day) RENAME (cpc AS cost_per_click, cpm AS cost_per_mille),
    round((clicks / nullif(impressions, 0) * 100)::DECIMAL(38, 12), 4)::DOUBLE AS ctr_pct,
    CASE
        WHEN conversions > 0 THEN round((spend_sar / conversions)::DECIMAL(38, 9), 2)::DOUBLE
    END AS cost_per_conversion,
    round(revenue_sar::DECIMAL - spend_sar::DECIMAL, 2)::DOUBLE AS net_revenue_sar
FROM silver_ad_spend AS ads
LEFT JOIN dim_date ON full_date = date
