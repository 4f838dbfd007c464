-- Every landed line with the values in its folder names.
SELECT
    *,
    try_cast(regexp_extract(file_path, '/year=(\d+)/', 1) AS INTEGER) AS year,
    try_cast(regexp_extract(file_path, '/month=(\d+)/', 1) AS INTEGER) AS month,
    try_cast(regexp_extract(file_path, '/day=(\d+)/', 1) AS INTEGER) AS day
FROM (SELECT * FROM landing_csv UNION ALL BY NAME SELECT * FROM landing_json)
