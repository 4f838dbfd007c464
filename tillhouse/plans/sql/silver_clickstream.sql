SELECT * EXCLUDE (received_at)
FROM distinct_clicks
