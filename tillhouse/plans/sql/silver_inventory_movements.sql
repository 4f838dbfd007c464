SELECT *
FROM current_inventory_movements
WHERE movement_id IS NOT NULL
