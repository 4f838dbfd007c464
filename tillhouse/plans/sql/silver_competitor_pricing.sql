SELECT * EXCLUDE (arrived_at)
FROM first_competitor_pricing
WHERE scrape_id IS NOT NULL
