SELECT * EXCLUDE (arrived_at)
FROM first_exchange_rates
WHERE date IS NOT NULL
