WITH counted AS (
    SELECT 'silver_payment_settlements' AS table_name, map {
        'pk_not_null': count(*) FILTER (gateway_transaction_id IS NOT NULL),
        'status_not_null': count(*) FILTER (status IS NOT NULL),
        'gateway_not_null': count(*) FILTER (gateway IS NOT NULL),
        'txn_date_valid': count(*) FILTER (transaction_date <= '2025-01-01'),
        'method_not_null': count(*) FILTER (payment_method IS NOT NULL),
        'amount_positive': count(*) FILTER (amount > 0),
        'fee_valid': count(*) FILTER (gateway_fee >= 0),
        'net_positive': count(*) FILTER (net_amount > 0),
        'net_calc_valid': count(*) FILTER (abs(net_amount - (amount - gateway_fee)) <= 0.02),
        'settlement_logic': count(*) FILTER (
            settlement_date IS NULL OR settlement_date >= transaction_date)
    } AS passes, count(*) AS tested
    FROM first_payment_settlements
)
SELECT
    table_name,
    rule,
    if(rule IN ('pk_not_null'), 'drop', 'warn') AS action,
    passes[rule] AS passed_records,
    tested - passes[rule] AS failed_records
FROM (SELECT *, unnest(map_keys(passes)) AS rule FROM counted)
