WITH expected AS (
    SELECT order_id, final_amount
    FROM silver_sales_orders
    WHERE year(order_date) = 2024 AND order_id IN (SELECT order_id FROM silver_payment_transactions)
), reported AS (
    SELECT merchant_order_id, count(*) AS n, sum(amount::DECIMAL) AS total
    FROM silver_payment_settlements
    WHERE merchant_order_id IS NOT NULL
    GROUP BY merchant_order_id
)
SELECT
    coalesce(expected.order_id, merchant_order_id) AS order_id,
    final_amount,
    coalesce(n, 0) AS settlements,
    round(total, 2)::DOUBLE AS settled_amount,
    round(total - final_amount::DECIMAL, 2)::DOUBLE AS difference,
    CASE
        WHEN expected.order_id IS NULL THEN 'unexpected'
        WHEN settlements = 0 THEN 'unsettled'
        WHEN settlements > 1 THEN 'multiple'
        WHEN difference BETWEEN -0.02 AND 0.02 THEN 'matched'
        ELSE 'mismatch'
    END AS outcome
FROM expected
FULL JOIN reported ON expected.order_id = merchant_order_id
