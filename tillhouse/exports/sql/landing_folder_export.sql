WITH exported(feed, year, month, day, amount) AS (
    SELECT 'ad_spend', year, month, day, spend_sar FROM first_ad_spend
    UNION ALL
    SELECT 'supplier_invoices', year, month, NULL, total_amount FROM silver_supplier_invoices
    UNION ALL
    SELECT 'clickstream', year, month, day, NULL FROM clickstream
)
SELECT
    feed, year, month, day, count(*) AS row_count, round(sum(amount::DECIMAL), 2)::DOUBLE AS amount
FROM exported
GROUP BY feed, year, month, day
