WITH counted AS (
    SELECT 'silver_customers' AS table_name, map {
        'pk_not_null': count(*) FILTER (customer_id IS NOT NULL),
        'name_not_null': count(*) FILTER (customer_name IS NOT NULL),
        'email_valid': count(*) FILTER (
            email SIMILAR TO '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'),
        'phone_valid': count(*) FILTER (length(phone) >= 7),
        'city_not_null': count(*) FILTER (city IS NOT NULL),
        'region_not_null': count(*) FILTER (region IS NOT NULL),
        'created_not_future': count(*) FILTER (
            created_at IS NULL OR created_at <= '2025-01-01 06:00:00+00')
    } AS passes, count(*) AS tested
    FROM current_customers
    UNION ALL
    SELECT 'silver_products' AS table_name, map {
        'pk_not_null': count(*) FILTER (product_id IS NOT NULL),
        'name_not_null': count(*) FILTER (product_name IS NOT NULL),
        'price_positive': count(*) FILTER (unit_price > 0),
        'cost_positive': count(*) FILTER (cost_price > 0),
        'price_gte_cost': count(*) FILTER (unit_price >= cost_price),
        'stock_valid': count(*) FILTER (current_stock >= 0),
        'category_not_null': count(*) FILTER (category IS NOT NULL),
        'brand_not_null': count(*) FILTER (brand IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM current_products
    UNION ALL
    SELECT 'silver_stores' AS table_name, map {
        'pk_not_null': count(*) FILTER (store_id IS NOT NULL),
        'name_not_null': count(*) FILTER (store_name IS NOT NULL),
        'city_not_null': count(*) FILTER (city IS NOT NULL),
        'region_not_null': count(*) FILTER (region IS NOT NULL),
        'type_not_null': count(*) FILTER (store_type IS NOT NULL)
    } AS passes, count(*) AS tested
    FROM current_stores
)
SELECT
    table_name,
    rule,
    if(rule IN ('pk_not_null', 'email_valid'), 'drop', 'warn') AS action,
    passes[rule] AS passed_records,
    tested - passes[rule] AS failed_records
FROM (SELECT *, unnest(map_keys(passes)) AS rule FROM counted)
