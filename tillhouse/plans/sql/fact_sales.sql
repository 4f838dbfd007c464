SELECT
    md5(order_id) AS fact_sales_key,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
    md5(c.customer_id) AS customer_key,
    md5(p.product_id) AS product_key,
    md5(s.store_id) AS store_key,
    md5(payment_method) AS payment_method_key,
    order_id, quantity, order_status, carrier, payment_method, shipping_status, payment_status,
    settlement_status, delivery_days, o.unit_price, discount_amount, total_amount, vat_amount,
    final_amount, gateway_fee, shipping_cost, cost_price,
    round(
        final_amount::DECIMAL - coalesce(cost_price::DECIMAL, 0) * quantity
            - coalesce(gateway_fee::DECIMAL, 0) - coalesce(shipping_cost::DECIMAL, 0),
        2
    )::DOUBLE AS estimated_profit,
    if(order_status = 'refunded', 1, 0) AS is_refund,
    order_date, shipped_date, actual_delivery
FROM silver_sales_orders AS o
LEFT JOIN silver_payment_transactions USING (order_id)
LEFT JOIN silver_shipping_details USING (order_id)
LEFT JOIN silver_customers AS c ON c.customer_id = o.customer_id
LEFT JOIN silver_products AS p ON p.product_id = o.product_id
LEFT JOIN silver_stores AS s ON s.store_id = o.store_id
