WITH paid AS (
    SELECT
        order_id,
        count(*) AS n,
        sum(gateway_fee::DECIMAL) AS total,
        first(payment_method ORDER BY payment_id::BIGINT DESC) AS method
    FROM silver_payment_transactions
    GROUP BY order_id
), shipped AS (
    SELECT order_id, count(*) AS n, sum(shipping_cost::DECIMAL) AS total
    FROM silver_shipping_details
    GROUP BY order_id
)
SELECT
    order_id,
    coalesce(strftime(order_date, '%Y%m%d')::INTEGER, -1) AS date_key,
    coalesce(md5(c.customer_id), '-1') AS customer_key,
    coalesce(md5(p.product_id), '-1') AS product_key,
    coalesce(md5(s.store_id), '-1') AS store_key,
    coalesce(md5(method), '-1') AS payment_method_key,
    coalesce(paid.n, 0) AS payments,
    coalesce(shipped.n, 0) AS shipments,
    final_amount,
    round(coalesce(paid.total, 0), 2)::DOUBLE AS gateway_fee,
    round(coalesce(shipped.total, 0), 2)::DOUBLE AS shipping_cost,
    round(
        final_amount::DECIMAL - coalesce(cost_price::DECIMAL, 0) * quantity
            - coalesce(paid.total, 0) - coalesce(shipped.total, 0),
        2
    )::DOUBLE AS estimated_profit,
    if(order_status = 'refunded', 1, 0) AS is_refund
FROM silver_sales_orders AS o
LEFT JOIN paid USING (order_id)
LEFT JOIN shipped USING (order_id)
LEFT JOIN silver_customers AS c ON c.customer_id = o.customer_id
LEFT JOIN silver_products AS p ON p.product_id = o.product_id
LEFT JOIN silver_stores AS s ON s.store_id = o.store_id
