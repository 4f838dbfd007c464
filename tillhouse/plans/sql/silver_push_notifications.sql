SELECT * EXCLUDE (arrived_at)
FROM first_push_notifications
WHERE notification_id IS NOT NULL
