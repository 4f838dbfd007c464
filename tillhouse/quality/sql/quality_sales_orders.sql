WITH counted AS (
    SELECT 'silver_sales_orders' AS table_name, map {
        'pk_not_null': count(*) FILTER (order_id IS NOT NULL),
        'customer_fk': count(*) FILTER (customer_id IS NOT NULL),
        'store_fk': count(*) FILTER (store_id IS NOT NULL),
        'product_fk': count(*) FILTER (product_id IS NOT NULL),
        'date_not_null': count(*) FILTER (order_date IS NOT NULL),
        'date_not_future': count(*) FILTER (order_date <= '2025-01-01 06:00:00+00'),
        'date_not_too_old': count(*) FILTER (order_date >= '2020-01-01'),
        'quantity_positive': count(*) FILTER (quantity > 0),
        'price_positive': count(*) FILTER (unit_price > 0),
        'total_positive': count(*) FILTER (total_amount > 0),
        'discount_valid': count(*) FILTER (discount_amount >= 0),
        'status_valid': count(*) FILTER (
            order_status IN ('delivered', 'confirmed', 'cancelled', 'returned', 'pending',
            'ship_pending', 'processing', 'shipped', 'refunded')),
        'total_calc_valid': count(*) FILTER (
            abs(total_amount - (quantity * unit_price - discount_amount)) <= total_amount * 0.05)
    } AS passes, count(*) AS tested
    FROM current_sales_orders
)
SELECT
    table_name,
    rule,
    if(rule IN ('pk_not_null'), 'drop', 'warn') AS action,
    passes[rule] AS passed_records,
    tested - passes[rule] AS failed_records
FROM (SELECT *, unnest(map_keys(passes)) AS rule FROM counted)
