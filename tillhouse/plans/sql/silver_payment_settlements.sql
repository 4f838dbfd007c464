SELECT * EXCLUDE (arrived_at)
FROM first_payment_settlements
WHERE gateway_transaction_id IS NOT NULL
