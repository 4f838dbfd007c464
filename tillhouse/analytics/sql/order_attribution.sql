WITH touches AS (
    SELECT
        user_id,
        'visit' AS touch_type,
        event_id AS touch_id,
        lower(referrer) AS touch_source,
        event_timestamp AS touched_at
    FROM silver_clickstream
    WHERE event_type = 'page_view' AND lower(referrer) != 'bot/crawler'
    UNION ALL
    SELECT 'user_' || customer_id, 'notification', notification_id, notification_type, opened_at
    FROM silver_push_notifications
    WHERE opened
)
SELECT
    order_id,
    customer_id,
    order_date,
    final_amount,
    coalesce(touches.touch_type, 'none') AS touch_type,
    touch_id,
    touch_source,
    touched_at
FROM silver_sales_orders
LEFT JOIN touches
    ON user_id = 'user_' || customer_id
    AND touched_at BETWEEN order_date - INTERVAL 168 HOURS AND order_date
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY touched_at DESC, touches.touch_type, touch_id DESC
) = 1
