SELECT * EXCLUDE (arrived_at)
FROM first_ad_spend
WHERE date IS NOT NULL AND spend_sar > 0
