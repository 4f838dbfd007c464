SELECT * EXCLUDE (arrived_at)
FROM first_return_requests
WHERE return_request_id IS NOT NULL
