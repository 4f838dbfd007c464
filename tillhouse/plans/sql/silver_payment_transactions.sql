SELECT *
FROM current_payment_transactions
WHERE payment_id IS NOT NULL
