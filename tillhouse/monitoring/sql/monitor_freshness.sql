WITH aged AS (
    SELECT *, date_diff('second', last_update, TIMESTAMPTZ '2025-01-01 06:00:00+00') / 3600 AS hours
    FROM feed_loads
)
SELECT
    layer || '_' || feed AS table_name,
    last_update,
    round(hours::DECIMAL(38, 9), 1)::DOUBLE AS hours_since_update,
    CASE
        WHEN hours IS NULL THEN 'ALERT - No data'
        WHEN hours > 48 THEN 'ALERT - Stale >48h'
        WHEN hours > 24 THEN 'WARNING - Stale >24h'
        ELSE 'FRESH'
    END AS status
FROM aged
