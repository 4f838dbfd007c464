SELECT
    gateway,
    CASE
        WHEN payment_method IN ('visa', 'mastercard', 'mada') THEN 'card'
        WHEN payment_method IN ('tamara', 'tabby') THEN 'bnpl'
        ELSE 'other'
    END AS route,
    strftime(transaction_date, '%Y-%m') AS year_month,
    count(*) AS settlements,
    round(coalesce(sum(amount::DECIMAL), 0), 2)::DOUBLE AS amount,
    round(coalesce(sum(gateway_fee::DECIMAL), 0), 2)::DOUBLE AS gateway_fee,
    round(coalesce(sum(net_amount::DECIMAL), 0), 2)::DOUBLE AS net_amount,
    count(*) FILTER (coalesce(abs(net_amount - (amount - gateway_fee)) > 0.02, true)) AS mismatches,
    avg(settlement_date - transaction_date) AS avg_lag_days
FROM silver_payment_settlements
GROUP BY 1, 2, 3
