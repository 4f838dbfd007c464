WITH counted AS (
    SELECT 'silver_shipping_details' AS table_name, map {
        'pk_not_null': count(*) FILTER (shipping_id IS NOT NULL),
        'order_fk': count(*) FILTER (order_id IS NOT NULL),
        'cost_valid': count(*) FILTER (shipping_cost >= 0),
        'status_valid': count(*) FILTER (
            shipping_status IN ('delivered', 'out_for_delivery', 'pending', 'in_transit',
            'cancelled', 'returned', 'shipped', 'unknown')),
        'shipped_not_future': count(*) FILTER (
            shipped_date IS NULL OR shipped_date <= '2025-01-01 06:00:00+00'),
        'delivery_after_ship': count(*) FILTER (
            actual_delivery IS NULL OR shipped_date IS NULL OR actual_delivery >= shipped_date)
    } AS passes, count(*) AS tested
    FROM current_shipping_details
    UNION ALL
    SELECT 'silver_inventory_movements' AS table_name, map {
        'pk_not_null': count(*) FILTER (movement_id IS NOT NULL),
        'product_fk': count(*) FILTER (product_id IS NOT NULL),
        'quantity_not_zero': count(*) FILTER (quantity <> 0),
        'type_valid': count(*) FILTER (
            movement_type IN ('stock_out', 'stock_in', 'return', 'transfer', 'sale', 'restock',
            'adjustment')),
        'date_valid': count(*) FILTER (movement_date <= '2025-01-01 06:00:00+00')
    } AS passes, count(*) AS tested
    FROM current_inventory_movements
    UNION ALL
    SELECT 'silver_product_reviews' AS table_name, map {
        'pk_not_null': count(*) FILTER (review_id IS NOT NULL),
        'product_fk': count(*) FILTER (product_id IS NOT NULL),
        'customer_fk': count(*) FILTER (customer_id IS NOT NULL),
        'order_fk': count(*) FILTER (order_id IS NOT NULL),
        'rating_valid': count(*) FILTER (rating BETWEEN 1 AND 5),
        'date_valid': count(*) FILTER (review_date <= '2025-01-01 06:00:00+00')
    } AS passes, count(*) AS tested
    FROM current_product_reviews
)
SELECT
    table_name,
    rule,
    if(rule IN ('pk_not_null'), 'drop', 'warn') AS action,
    passes[rule] AS passed_records,
    tested - passes[rule] AS failed_records
FROM (SELECT *, unnest(map_keys(passes)) AS rule FROM counted)
