WITH counted(table_name, expected_min, row_count) AS (
    SELECT 'bronze_customers', 9000, count(*) FROM customers
    UNION ALL SELECT 'silver_customers', 9000, count(*) FROM silver_customers
    UNION ALL SELECT 'bronze_products', 30, count(*) FROM products
    UNION ALL SELECT 'silver_products', 30, count(*) FROM silver_products
    UNION ALL SELECT 'bronze_stores', 40, count(*) FROM stores
    UNION ALL SELECT 'silver_stores', 40, count(*) FROM silver_stores
    UNION ALL SELECT 'bronze_sales_orders', 1000000, count(*) FROM sales_orders
    UNION ALL SELECT 'silver_sales_orders', 1000000, count(*) FROM silver_sales_orders
    UNION ALL SELECT 'bronze_payment_transactions', 1000000, count(*) FROM payment_transactions
    UNION ALL SELECT 'silver_payment_transactions', 1000000, count(*)
        FROM silver_payment_transactions
    UNION ALL SELECT 'bronze_shipping_details', 1000000, count(*) FROM shipping_details
    UNION ALL SELECT 'silver_shipping_details', 1000000, count(*) FROM silver_shipping_details
    UNION ALL SELECT 'bronze_inventory_movements', 400000, count(*) FROM inventory_movements
    UNION ALL SELECT 'silver_inventory_movements', 400000, count(*) FROM silver_inventory_movements
    UNION ALL SELECT 'bronze_product_reviews', 80000, count(*) FROM product_reviews
    UNION ALL SELECT 'silver_product_reviews', 80000, count(*) FROM silver_product_reviews
    UNION ALL SELECT 'bronze_ad_spend', 30000, count(*) FROM parsed_ad_spend
    UNION ALL SELECT 'silver_ad_spend', 25000, count(*) FROM silver_ad_spend
    UNION ALL SELECT 'bronze_competitor_pricing', 40000, count(*) FROM parsed_competitor_pricing
    UNION ALL SELECT 'silver_competitor_pricing', 4000, count(*) FROM silver_competitor_pricing
    UNION ALL SELECT 'bronze_exchange_rates', 4000, count(*) FROM parsed_exchange_rates
    UNION ALL SELECT 'silver_exchange_rates', 3500, count(*) FROM silver_exchange_rates
    UNION ALL SELECT 'bronze_payment_settlements', 80000, count(*) FROM parsed_payment_settlements
    UNION ALL SELECT 'silver_payment_settlements', 75000, count(*) FROM silver_payment_settlements
    UNION ALL SELECT 'bronze_supplier_invoices', 200, count(*) FROM parsed_supplier_invoices
    UNION ALL SELECT 'silver_supplier_invoices', 180, count(*) FROM silver_supplier_invoices
    UNION ALL SELECT 'bronze_return_requests', 1000, count(*) FROM parsed_return_requests
    UNION ALL SELECT 'silver_return_requests', 900, count(*) FROM silver_return_requests
    UNION ALL SELECT 'bronze_shipping_manifests', 150000, count(*) FROM parsed_shipping_manifests
    UNION ALL SELECT 'silver_shipping_manifests', 140000, count(*) FROM silver_shipping_manifests
    UNION ALL SELECT 'bronze_clickstream', 1000000, count(*) FROM clickstream
    UNION ALL SELECT 'silver_clickstream', 900000, count(*) FROM silver_clickstream
    UNION ALL SELECT 'bronze_social_media', 100000, count(*) FROM parsed_social_media
    UNION ALL SELECT 'silver_social_media', 90000, count(*) FROM silver_social_media
    UNION ALL SELECT 'bronze_push_notifications', 50000, count(*) FROM parsed_push_notifications
    UNION ALL SELECT 'silver_push_notifications', 45000, count(*) FROM silver_push_notifications
    UNION ALL SELECT 'bronze_customer_segmentation', 9000, count(*) FROM customer_segmentation
    UNION ALL SELECT 'silver_customer_segmentation', 9000, count(*) FROM customer_segmentation
    UNION ALL SELECT 'bronze_demand_forecasts', 150000, count(*) FROM demand_forecasts
    UNION ALL SELECT 'silver_demand_forecasts', 140000, count(*) FROM demand_forecasts
    UNION ALL SELECT 'dim_customers', 9000, count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', 30, count(*) FROM dim_products
    UNION ALL SELECT 'dim_stores', 40, count(*) FROM dim_stores
    UNION ALL SELECT 'dim_date', 2000, count(*) FROM dim_date
    UNION ALL SELECT 'dim_payment_method', 5, count(*) FROM dim_payment_method
    UNION ALL SELECT 'fact_sales', 1000000, count(*) FROM fact_sales
    UNION ALL SELECT 'fact_ad_spend', 25000, count(*) FROM fact_ad_spend
    UNION ALL SELECT 'fact_competitor_pricing', 4000, count(*) FROM fact_competitor_pricing
)
SELECT
    coalesce(nullif(regexp_extract(table_name, '^(bronze|silver)'), ''), 'gold') AS layer,
    table_name,
    row_count,
    expected_min::BIGINT AS expected_min,
    (2000 * row_count + expected_min) // (2 * expected_min) / 10 AS pct_of_expected,
    CASE
        WHEN row_count = 0 THEN 'ALERT - Empty table'
        WHEN row_count < expected_min / 2 THEN 'ALERT - Below 50%'
        WHEN row_count < expected_min THEN 'WARNING - Below expected'
        ELSE 'PASS'
    END AS status
FROM counted
