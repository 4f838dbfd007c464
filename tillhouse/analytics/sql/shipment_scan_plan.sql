WITH parcels AS (
    SELECT
        order_id, shipping_id, carrier, city,
        order_status = 'returned' AS is_returned,
        order_date::DATE + 1 AS pickup,
        CASE
            WHEN region = 'Riyadh Region' THEN 2
            WHEN region IN ('Makkah Region', 'Eastern Region') THEN 3
            WHEN region IN ('Madinah Region', 'Asir Region') THEN 5
            ELSE 7
        END AS days,
        unnest([1, 2, 3, 4]) AS event_seq
    FROM silver_sales_orders
    LEFT JOIN silver_shipping_details USING (order_id)
    LEFT JOIN silver_customers USING (customer_id)
    WHERE year(order_date) = 2024 AND order_status <> 'cancelled'
)
SELECT
    order_id, shipping_id, carrier, event_seq,
    [
        'picked_up', 'in_transit', 'out_for_delivery', if(is_returned, 'returned', 'delivered')
    ][event_seq] AS event_type,
    pickup + [0, 1, days - 1, if(is_returned, days + 3, days)][event_seq] AS event_date,
    ['Warehouse', 'Sorting Hub', city, if(is_returned, 'Return Hub', city)][event_seq] AS location
FROM parcels
