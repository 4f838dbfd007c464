WITH reached AS (
    SELECT device_type, referrer, step, count(*) FILTER (depth >= step) AS sessions
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM session_summary WHERE NOT is_orphan)
    GROUP BY ALL
)
SELECT
    *,
    ['page_view', 'product_view', 'add_to_cart', 'checkout_start', 'checkout_complete'][step]
        AS step_name,
    sessions / first(sessions) OVER steps AS rate_from_first,
    sessions / nullif(lag(sessions) OVER steps, 0) AS rate_from_previous
FROM reached
WINDOW steps AS (PARTITION BY device_type, referrer ORDER BY step)
