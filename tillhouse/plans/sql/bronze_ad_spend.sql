SELECT
    * EXCLUDE (line, line_id, file_path, arrived_at, malformed),
    CASE WHEN malformed THEN line END AS _rescued_data,
    file_path AS _source_file
FROM parsed_ad_spend
