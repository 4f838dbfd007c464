WITH days AS (
    SELECT platform, DATE '2024-01-01' + unnest(range(366))::INTEGER AS date
    FROM (SELECT DISTINCT platform FROM silver_ad_spend WHERE platform IS NOT NULL)
)
SELECT
    date,
    platform,
    CASE
        WHEN date BETWEEN '2024-03-10' AND '2024-04-09' THEN 'ramadan'
        WHEN date BETWEEN '2024-11-25' AND '2024-11-30' THEN 'white_friday'
        WHEN date = '2024-09-23' THEN 'national_day'
        WHEN month(date) IN (7, 8) THEN 'summer'
        ELSE 'regular'
    END AS season,
    (map {
        'ramadan': 2, 'white_friday': 3, 'national_day': 1.8, 'summer': 0.8, 'regular': 1
    })[season]::DOUBLE AS season_mult,
    if(dayname(date) IN ('Friday', 'Saturday'), 0.7, 1)::DOUBLE AS weekend_mult,
    round(coalesce(sum(ads.spend_sar::DECIMAL), 0), 2)::DOUBLE AS spend_sar,
    coalesce(sum(ads.spend_sar), 0) / (season_mult * weekend_mult) AS adjusted_spend
FROM days
LEFT JOIN silver_ad_spend AS ads USING (platform, date)
GROUP BY date, platform
