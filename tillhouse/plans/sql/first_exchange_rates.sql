-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    upper(trim(base_currency, ' ')) AS base_currency,
    CASE WHEN trim(date, ' ') SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast(trim(date, ' ') AS DATE) END AS date,
    exchange_rate,
    CASE WHEN trim(fetch_timestamp, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][01]\d:\d\d)'
        THEN try_cast(trim(fetch_timestamp, ' ') AS TIMESTAMPTZ) END AS fetch_timestamp,
    inverse_rate,
    trim(source, ' ') AS source,
    upper(trim(target_currency, ' ')) AS target_currency,
    year, month, day, arrived_at
FROM parsed_exchange_rates AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY
        trim(raw.date, ' '),
        trim(raw.base_currency, ' '),
        trim(raw.target_currency, ' '),
        trim(raw.source, ' ')
    ORDER BY arrived_at, line_id
) = 1
