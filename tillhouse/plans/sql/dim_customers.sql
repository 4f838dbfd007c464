SELECT
    md5(customer_id) AS customer_key,
    * RENAME (created_at AS customer_since, updated_at AS last_updated),
    CASE
        WHEN region = 'Riyadh Region' THEN 'Central'
        WHEN region IN ('Makkah Region', 'Madinah Region') THEN 'Western'
        WHEN region = 'Eastern Region' THEN 'Eastern'
        WHEN region IN ('Asir Region', 'Jizan Region', 'Najran Region') THEN 'Southern'
        ELSE 'Northern'
    END AS region_zone
FROM silver_customers
