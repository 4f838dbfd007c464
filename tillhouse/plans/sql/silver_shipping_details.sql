SELECT *
FROM current_shipping_details
WHERE shipping_id IS NOT NULL
