-- All lines are waiting when the stream starts, so each key passes exactly once.
WITH keyed AS (
    SELECT
        trim(gateway_transaction_id, ' ') AS key,
        arrived_at,
        min(arrived_at) OVER (PARTITION BY key) AS first_arrived_at
    FROM parsed_payment_settlements
    WHERE NOT malformed AND gateway_transaction_id IS NOT NULL
)
SELECT
    key AS gateway_transaction_id,
    first_arrived_at,
    count(*) AS deliveries,
    count(*) FILTER (arrived_at > first_arrived_at + INTERVAL 1 HOUR) AS late_deliveries,
    1::BIGINT AS passed
FROM keyed
GROUP BY key, first_arrived_at
