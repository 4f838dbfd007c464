WITH counted AS (
    SELECT 'dim_date' AS table_name, map {
        'valid_date_key': count(*) FILTER (date_key IS NOT NULL),
        'valid_full_date': count(*) FILTER (full_date IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM dim_date
    UNION ALL
    SELECT 'dim_customers' AS table_name, map {
        'valid_customer_key': count(*) FILTER (customer_key IS NOT NULL),
        'valid_customer_id': count(*) FILTER (customer_id IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products' AS table_name, map {
        'valid_product_key': count(*) FILTER (product_key IS NOT NULL),
        'valid_unit_price': count(*) FILTER (unit_price >= 0),
        'valid_cost_price': count(*) FILTER (cost_price >= 0)
    } AS passes, count(*) AS tested
    FROM dim_products
    UNION ALL
    SELECT 'dim_stores' AS table_name, map {
        'valid_store_key': count(*) FILTER (store_key IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM dim_stores
    UNION ALL
    SELECT 'dim_payment_method' AS table_name, map {
        'valid_payment_key': count(*) FILTER (payment_method_key IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM dim_payment_method
    UNION ALL
    SELECT 'fact_sales' AS table_name, map {
        'valid_fact_key': count(*) FILTER (fact_sales_key IS NOT NULL),
        'valid_quantity': count(*) FILTER (quantity > 0),
        'valid_final_amount': count(*) FILTER (final_amount >= 0 OR is_refund = 1)
    } AS passes, count(*) AS tested
    FROM fact_sales
    UNION ALL
    SELECT 'fact_ad_spend' AS table_name, map {
        'valid_ad_key': count(*) FILTER (fact_ad_spend_key IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM fact_ad_spend
    UNION ALL
    SELECT 'fact_competitor_pricing' AS table_name, map {
        'valid_competitor_key': count(*) FILTER (fact_competitor_key IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM fact_competitor_pricing
)
SELECT
    table_name,
    rule,
    'warn' AS action,
    passes[rule] AS passed_records,
    tested - passes[rule] AS failed_records
FROM (SELECT *, unnest(map_keys(passes)) AS rule FROM counted)
