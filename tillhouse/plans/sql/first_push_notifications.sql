-- The first well-formed line of each key, normalised, before any rule drops it.
SELECT
    trim(notification_id, ' ') AS notification_id,
    trim(customer_id, ' ') AS customer_id,
    trim(order_id, ' ') AS order_id,
    lower(trim(notification_type, ' ')) AS notification_type,
    lower(trim(channel, ' ')) AS channel,
    trim(device_token, ' ') AS device_token,
    trim(title, ' ') AS title,
    CASE WHEN trim(sent_at, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][01]\d:\d\d)'
        THEN try_cast(trim(sent_at, ' ') AS TIMESTAMPTZ) END AS sent_at,
    lower(trim(delivery_status, ' ')) AS delivery_status,
    opened,
    CASE WHEN trim(opened_at, ' ') SIMILAR TO
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-][01]\d:\d\d)'
        THEN try_cast(trim(opened_at, ' ') AS TIMESTAMPTZ) END AS opened_at,
    year, month, day, arrived_at
FROM parsed_push_notifications AS raw
WHERE NOT malformed
QUALIFY row_number() OVER (
    PARTITION BY trim(raw.notification_id, ' ')
    ORDER BY arrived_at, line_id
) = 1
