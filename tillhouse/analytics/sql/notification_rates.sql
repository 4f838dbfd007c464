WITH flagged AS (
    SELECT *, delivery_status = 'delivered' AND opened AS was_read FROM silver_push_notifications
)
SELECT
    notification_type,
    channel,
    count(*) AS sent,
    count(*) FILTER (delivery_status = 'delivered') AS delivered,
    count(*) FILTER (was_read) AS opened,
    delivered / sent AS delivery_rate,
    count(*) FILTER (was_read) / nullif(delivered, 0) AS open_rate,
    avg(epoch_us(opened_at) - epoch_us(sent_at)) FILTER (was_read AND opened_at >= sent_at) / 6e7
        AS avg_minutes_to_open
FROM flagged
GROUP BY notification_type, channel
