SELECT * EXCLUDE (arrived_at)
FROM first_social_media
WHERE post_id IS NOT NULL
