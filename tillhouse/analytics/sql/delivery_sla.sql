WITH promised AS (
    SELECT
        *,
        CASE
            WHEN delivery_region = 'Riyadh Region' THEN 2
            WHEN delivery_region IN ('Makkah Region', 'Eastern Region') THEN 3
            WHEN delivery_region IN ('Madinah Region', 'Asir Region') THEN 5
            ELSE 7
        END AS expected_days
    FROM silver_shipping_details
)
SELECT
    carrier,
    delivery_region,
    expected_days,
    count(*) AS shipments,
    count(*) FILTER (delivery_days BETWEEN 0 AND expected_days) AS on_time,
    count(*) FILTER (delivery_days > expected_days) AS late,
    on_time / nullif(on_time + late, 0) AS on_time_rate,
    avg(delivery_days) FILTER (delivery_days >= 0) AS avg_delivery_days
FROM promised
GROUP BY carrier, delivery_region, expected_days
