WITH counted AS (
    SELECT feed, count(*) AS total_rows, count(DISTINCT line) AS distinct_rows
    FROM delivered_lines
    GROUP BY feed
    UNION ALL
    SELECT 'clickstream', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM clickstream))
    FROM clickstream
)
SELECT
    *,
    total_rows - distinct_rows AS duplicate_rows,
    duplicate_rows / total_rows AS duplicate_rate
FROM counted
WHERE total_rows > 0
