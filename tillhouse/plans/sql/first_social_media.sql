-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    trim(post_id, ' ') AS post_id,
    lower(trim(platform, ' ')) AS platform,
    CASE WHEN trim(post_timestamp, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][01]\d:\d\d)'
        THEN try_cast(trim(post_timestamp, ' ') AS TIMESTAMPTZ) END AS post_timestamp,
    post_date,
    trim(author_id, ' ') AS author_id,
    lower(trim(language, ' ')) AS language,
    trim(text, ' ') AS text,
    lower(trim(sentiment, ' ')) AS sentiment,
    trim(store_mentioned, ' ') AS store_mentioned,
    trim(product_mentioned, ' ') AS product_mentioned,
    likes,
    shares,
    comments,
    year, month, day, arrived_at
FROM parsed_social_media AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY trim(raw.post_id, ' ')
    ORDER BY arrived_at, line_id
) = 1
