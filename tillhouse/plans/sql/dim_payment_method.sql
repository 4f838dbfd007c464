SELECT
    md5(payment_method) AS payment_method_key,
    payment_method,
    min(payment_gateway) AS payment_gateway,
    CASE
        WHEN payment_method IN ('visa', 'mastercard', 'mada') THEN 'Card'
        WHEN payment_method IN ('tamara', 'tabby') THEN 'BNPL'
        WHEN payment_method = 'stc pay' THEN 'Digital Wallet'
        WHEN payment_method = 'cash on delivery' THEN 'Cash'
        ELSE 'Other'
    END AS payment_type,
    (payment_type <> 'Cash')::INTEGER AS is_digital,
    (payment_type = 'BNPL')::INTEGER AS is_bnpl
FROM silver_payment_transactions
GROUP BY payment_method
