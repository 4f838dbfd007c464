WITH quotes AS (
    SELECT *
    FROM silver_exchange_rates
    WHERE base_currency = 'SAR' AND target_currency IS NOT NULL AND exchange_rate > 0
), days AS (
    SELECT target_currency, DATE '2024-01-01' + unnest(range(366))::INTEGER AS date
    FROM (SELECT DISTINCT target_currency FROM quotes)
)
SELECT DISTINCT ON (days.date, days.target_currency)
    days.date,
    days.target_currency,
    exchange_rate,
    round((1 / exchange_rate)::DECIMAL(38, 13), 6)::DOUBLE AS inverse_rate,
    quotes.date AS quote_date
FROM days
LEFT JOIN quotes ON quotes.target_currency = days.target_currency AND quotes.date <= days.date
ORDER BY quotes.date DESC, fetch_timestamp DESC NULLS LAST, exchange_rate DESC
