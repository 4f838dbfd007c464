-- The discount is rounded in whole numbers, since a quotient of doubles can miss a tie.
WITH priced AS (
    SELECT
        *,
        (original_price * 100)::HUGEINT AS cents,
        cents - (current_price * 100)::HUGEINT AS saved,
        sign(saved) * ((2000 * abs(saved) + cents) // (2 * cents))::BIGINT * 0.1 AS discount
    FROM silver_competitor_pricing
    WHERE current_price > 0 AND original_price > 0
)
SELECT
    competitor_id,
    strftime(scrape_date, '%Y-%m') AS year_month,
    count(*) AS offers,
    count(*) FILTER (discount > 0) AS discounted,
    avg(discount) AS avg_discount_pct,
    max(discount)::DOUBLE AS max_discount_pct,
    count(*) FILTER (abs(discount_percentage::DECIMAL - discount) > 0.15) AS misreported
FROM priced
GROUP BY 1, 2
