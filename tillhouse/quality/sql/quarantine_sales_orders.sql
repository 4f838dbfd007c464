SELECT
    order_id,
    order_date,
    order_status,
    total_amount,
    list_sort(list_distinct([
        if(order_id IS NOT NULL, NULL, 'pk_not_null'),
        if(customer_id IS NOT NULL, NULL, 'customer_fk'),
        if(store_id IS NOT NULL, NULL, 'store_fk'),
        if(product_id IS NOT NULL, NULL, 'product_fk'),
        if(order_date IS NOT NULL, NULL, 'date_not_null'),
        if(order_date <= '2025-01-01 06:00:00+00', NULL, 'date_not_future'),
        if(order_date >= '2020-01-01', NULL, 'date_not_too_old'),
        if(quantity > 0, NULL, 'quantity_positive'),
        if(unit_price > 0, NULL, 'price_positive'),
        if(total_amount > 0, NULL, 'total_positive'),
        if(discount_amount >= 0, NULL, 'discount_valid'),
        if(
            order_status IN ('delivered', 'confirmed', 'cancelled', 'returned', 'pending',
            'ship_pending', 'processing', 'shipped', 'refunded'),
            NULL, 'status_valid'),
        if(
            abs(total_amount - (quantity * unit_price - discount_amount)) <= total_amount * 0.05,
            NULL, 'total_calc_valid')
    ])) AS broken_rules,
    order_id IS NULL AS dropped
FROM current_sales_orders
WHERE len(broken_rules) > 0
