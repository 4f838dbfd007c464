WITH levelled AS (
    SELECT *, unnest(['overall', 'store', 'day']) AS level, coalesce(likes = 10000, false) AS is_bot
    FROM silver_social_media
)
SELECT
    level, platform, sentiment, language,
    CASE WHEN level = 'store' THEN store_mentioned END AS store_mentioned,
    CASE WHEN level = 'day' THEN post_date END AS post_date,
    count(*) AS mentions,
    count(*) FILTER (is_bot) AS bots,
    coalesce(sum(likes) FILTER (NOT is_bot), 0)::BIGINT AS likes,
    coalesce(sum(shares) FILTER (NOT is_bot), 0)::BIGINT AS shares,
    coalesce(sum(comments) FILTER (NOT is_bot), 0)::BIGINT AS comments
FROM levelled
GROUP BY 1, 2, 3, 4, 5, 6
