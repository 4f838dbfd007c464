SELECT
    md5(store_id) AS store_key,
    * RENAME (created_at AS opened_at, updated_at AS last_updated),
    CASE
        WHEN region = 'Riyadh Region' THEN 'Central'
        WHEN region IN ('Makkah Region', 'Madinah Region') THEN 'Western'
        WHEN region = 'Eastern Region' THEN 'Eastern'
        ELSE 'Other'
    END AS region_zone
FROM silver_stores
