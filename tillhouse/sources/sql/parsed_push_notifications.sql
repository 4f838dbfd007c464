SELECT
    if(json_type(j, 'notification_id') = 'VARCHAR', j ->> 'notification_id', NULL)
        AS notification_id,
    if(json_type(j, 'customer_id') = 'VARCHAR', j ->> 'customer_id', NULL) AS customer_id,
    if(json_type(j, 'order_id') = 'VARCHAR', j ->> 'order_id', NULL) AS order_id,
    if(json_type(j, 'notification_type') = 'VARCHAR', j ->> 'notification_type', NULL)
        AS notification_type,
    if(json_type(j, 'channel') = 'VARCHAR', j ->> 'channel', NULL) AS channel,
    if(json_type(j, 'device_token') = 'VARCHAR', j ->> 'device_token', NULL) AS device_token,
    if(json_type(j, 'title') = 'VARCHAR', j ->> 'title', NULL) AS title,
    if(json_type(j, 'sent_at') = 'VARCHAR', j ->> 'sent_at', NULL) AS sent_at,
    if(json_type(j, 'delivery_status') = 'VARCHAR', j ->> 'delivery_status', NULL)
        AS delivery_status,
    CASE WHEN (j -> 'opened')::VARCHAR SIMILAR TO 'true|false'
        THEN try_cast((j -> 'opened')::VARCHAR AS BOOLEAN) END AS opened,
    if(json_type(j, 'opened_at') = 'VARCHAR', j ->> 'opened_at', NULL) AS opened_at,
    year, month, day, line, line_id, file_path, arrived_at,
    json_type(j) IS DISTINCT FROM 'OBJECT'
        OR ((j ->> 'notification_id') IS NOT NULL AND notification_id IS NULL)
        OR ((j ->> 'customer_id') IS NOT NULL AND customer_id IS NULL)
        OR ((j ->> 'order_id') IS NOT NULL AND order_id IS NULL)
        OR ((j ->> 'notification_type') IS NOT NULL AND notification_type IS NULL)
        OR ((j ->> 'channel') IS NOT NULL AND channel IS NULL)
        OR ((j ->> 'device_token') IS NOT NULL AND device_token IS NULL)
        OR ((j ->> 'title') IS NOT NULL AND title IS NULL)
        OR ((j ->> 'sent_at') IS NOT NULL AND sent_at IS NULL)
        OR ((j ->> 'delivery_status') IS NOT NULL AND delivery_status IS NULL)
        OR ((j ->> 'opened') IS NOT NULL AND opened IS NULL)
        OR ((j ->> 'opened_at') IS NOT NULL AND opened_at IS NULL) AS malformed
FROM (SELECT *, try_cast(line AS JSON) AS j FROM delivered_lines WHERE feed = 'push_notifications')
