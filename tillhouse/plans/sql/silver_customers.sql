SELECT *
FROM current_customers
WHERE customer_id IS NOT NULL
    AND email SIMILAR TO '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'
