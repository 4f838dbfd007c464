WITH milestones AS (
    SELECT
        order_id,
        order_status,
        order_date::DATE AS ordered_on,
        (
            SELECT min(transaction_date)::DATE FROM silver_payment_transactions
            WHERE order_id = o.order_id AND payment_status IN ('paid', 'completed', 'refunded')
        ) AS paid_on,
        (
            SELECT min(settlement_date) FROM silver_payment_settlements
            WHERE merchant_order_id = o.order_id AND status = 'settled'
        ) AS settled_on,
        (SELECT min(shipped_date)::DATE FROM silver_shipping_details WHERE order_id = o.order_id)
            AS shipped_on,
        (SELECT min(actual_delivery)::DATE FROM silver_shipping_details WHERE order_id = o.order_id)
            AS delivered_on,
        (SELECT min(review_date)::DATE FROM silver_product_reviews WHERE order_id = o.order_id)
            AS reviewed_on,
        (SELECT min(request_date) FROM silver_return_requests WHERE order_id = o.order_id)
            AS return_requested_on
    FROM silver_sales_orders AS o
)
SELECT
    *,
    (shipped_on - ordered_on)::INTEGER AS days_to_ship,
    (delivered_on - ordered_on)::INTEGER AS days_to_deliver,
    (settled_on - ordered_on)::INTEGER AS days_to_settle,
    CASE
        WHEN return_requested_on IS NOT NULL THEN 'return_requested'
        WHEN delivered_on IS NOT NULL THEN 'delivered'
        WHEN shipped_on IS NOT NULL THEN 'shipped'
        WHEN paid_on IS NOT NULL THEN 'paid'
        ELSE 'ordered'
    END AS stage
FROM milestones
