WITH gaps AS (
    SELECT
        *,
        event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
            > INTERVAL 30 MINUTES AS starts_visit
    FROM silver_clickstream
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_visit) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM gaps
)
SELECT
    user_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_type = 'checkout_complete') AS purchases
FROM numbered
GROUP BY user_id, visit
