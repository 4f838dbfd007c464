SELECT
    if(json_type(j, 'post_id') = 'VARCHAR', j ->> 'post_id', NULL) AS post_id,
    if(json_type(j, 'platform') = 'VARCHAR', j ->> 'platform', NULL) AS platform,
    if(json_type(j, 'post_timestamp') = 'VARCHAR', j ->> 'post_timestamp', NULL)
        AS post_timestamp,
    CASE WHEN (j ->> 'post_date') SIMILAR TO '\d{4}-\d\d-\d\d'
        THEN try_cast((j ->> 'post_date') AS DATE) END AS post_date,
    if(json_type(j, 'author_id') = 'VARCHAR', j ->> 'author_id', NULL) AS author_id,
    if(json_type(j, 'language') = 'VARCHAR', j ->> 'language', NULL) AS language,
    if(json_type(j, 'text') = 'VARCHAR', j ->> 'text', NULL) AS text,
    if(json_type(j, 'sentiment') = 'VARCHAR', j ->> 'sentiment', NULL) AS sentiment,
    if(json_type(j, 'store_mentioned') = 'VARCHAR', j ->> 'store_mentioned', NULL)
        AS store_mentioned,
    if(json_type(j, 'product_mentioned') = 'VARCHAR', j ->> 'product_mentioned', NULL)
        AS product_mentioned,
    CASE WHEN (j -> 'likes')::VARCHAR SIMILAR TO '[+-]?\d+'
        THEN try_cast((j -> 'likes')::VARCHAR AS INTEGER) END AS likes,
    CASE WHEN (j -> 'shares')::VARCHAR SIMILAR TO '[+-]?\d+'
        THEN try_cast((j -> 'shares')::VARCHAR AS INTEGER) END AS shares,
    CASE WHEN (j -> 'comments')::VARCHAR SIMILAR TO '[+-]?\d+'
        THEN try_cast((j -> 'comments')::VARCHAR AS INTEGER) END AS comments,
    year, month, day, line, line_id, file_path, arrived_at,
    json_type(j) IS DISTINCT FROM 'OBJECT'
        OR ((j ->> 'post_id') IS NOT NULL AND post_id IS NULL)
        OR ((j ->> 'platform') IS NOT NULL AND platform IS NULL)
        OR ((j ->> 'post_timestamp') IS NOT NULL AND post_timestamp IS NULL)
        OR ((j ->> 'post_date') IS NOT NULL AND post_date IS NULL)
        OR ((j ->> 'author_id') IS NOT NULL AND author_id IS NULL)
        OR ((j ->> 'language') IS NOT NULL AND language IS NULL)
        OR ((j ->> 'text') IS NOT NULL AND text IS NULL)
        OR ((j ->> 'sentiment') IS NOT NULL AND sentiment IS NULL)
        OR ((j ->> 'store_mentioned') IS NOT NULL AND store_mentioned IS NULL)
        OR ((j ->> 'product_mentioned') IS NOT NULL AND product_mentioned IS NULL)
        OR ((j ->> 'likes') IS NOT NULL AND likes IS NULL)
        OR ((j ->> 'shares') IS NOT NULL AND shares IS NULL)
        OR ((j ->> 'comments') IS NOT NULL AND comments IS NULL) AS malformed
FROM (SELECT *, try_cast(line AS JSON) AS j FROM delivered_lines WHERE feed = 'social_media')
