SELECT
    * EXCLUDE (line, line_id, file_path, arrived_at, malformed)
        REPLACE (month::BIGINT AS month, day::BIGINT AS day),
    CASE WHEN malformed THEN line END AS _rescued_data,
    file_path AS _source_file
FROM parsed_exchange_rates
