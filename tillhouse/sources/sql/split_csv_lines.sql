-- CSV lines with their fields as a list f, empty fields being null.
SELECT
    *,
    [
        nullif(trim(field, '"'), '')
        FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)
    ] AS f
FROM delivered_lines
WHERE suffix(file_path, '.csv')
