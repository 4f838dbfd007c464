SELECT
    if(json_type(j, 'api_url') = 'VARCHAR', j ->> 'api_url', NULL) AS api_url,
    if(json_type(j, 'base_currency') = 'VARCHAR', j ->> 'base_currency', NULL)
        AS base_currency,
    if(json_type(j, 'date') = 'VARCHAR', j ->> 'date', NULL) AS date,
    CASE WHEN (j -> 'exchange_rate')::VARCHAR SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast((j -> 'exchange_rate')::VARCHAR AS DOUBLE) END AS exchange_rate,
    if(json_type(j, 'fetch_timestamp') = 'VARCHAR', j ->> 'fetch_timestamp', NULL)
        AS fetch_timestamp,
    CASE WHEN (j -> 'inverse_rate')::VARCHAR SIMILAR TO '[+-]?[\d.]+([eE][+-]?\d+)?'
        THEN try_cast((j -> 'inverse_rate')::VARCHAR AS DOUBLE) END AS inverse_rate,
    if(json_type(j, 'source') = 'VARCHAR', j ->> 'source', NULL) AS source,
    if(json_type(j, 'target_currency') = 'VARCHAR', j ->> 'target_currency', NULL)
        AS target_currency,
    year, month, day, line, line_id, file_path, arrived_at,
    json_type(j) IS DISTINCT FROM 'OBJECT'
        OR ((j ->> 'api_url') IS NOT NULL AND api_url IS NULL)
        OR ((j ->> 'base_currency') IS NOT NULL AND base_currency IS NULL)
        OR ((j ->> 'date') IS NOT NULL AND date IS NULL)
        OR ((j ->> 'exchange_rate') IS NOT NULL AND exchange_rate IS NULL)
        OR ((j ->> 'fetch_timestamp') IS NOT NULL AND fetch_timestamp IS NULL)
        OR ((j ->> 'inverse_rate') IS NOT NULL AND inverse_rate IS NULL)
        OR ((j ->> 'source') IS NOT NULL AND source IS NULL)
        OR ((j ->> 'target_currency') IS NOT NULL AND target_currency IS NULL) AS malformed
FROM (SELECT *, try_cast(line AS JSON) AS j FROM delivered_lines WHERE feed = 'exchange_rates')
