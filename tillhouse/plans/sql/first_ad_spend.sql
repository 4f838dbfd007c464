-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    date,
    trim(campaign_name, ' ') AS campaign_name,
    lower(trim(campaign_type, ' ')) AS campaign_type,
    lower(trim(campaign_category, ' ')) AS campaign_category,
    lower(trim(platform, ' ')) AS platform,
    impressions,
    clicks,
    spend_sar,
    conversions,
    revenue_sar,
    roas,
    cpc,
    cpm,
    upper(trim(currency, ' ')) AS currency,
    upper(trim(country, ' ')) AS country,
    year, month, day, arrived_at
FROM parsed_ad_spend AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY
        raw.date,
        trim(raw.campaign_name, ' '),
        trim(raw.platform, ' '),
        trim(raw.country, ' ')
    ORDER BY arrived_at, line_id
) = 1
