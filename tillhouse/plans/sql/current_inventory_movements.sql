-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    movement_id::VARCHAR AS movement_id,
    product_id::VARCHAR AS product_id,
    store_id::VARCHAR AS store_id,
    lower(trim(movement_type, ' ')) AS movement_type,
    quantity,
    movement_date,
    reference_id::VARCHAR AS reference_id,
    trim(notes, ' ') AS notes
FROM inventory_movements AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.movement_id
    ORDER BY
        raw.movement_date DESC, raw.product_id DESC, raw.store_id DESC,
        trim(raw.movement_type, ' ') DESC, raw.quantity DESC, raw.reference_id DESC,
        trim(raw.notes, ' ') DESC
) = 1
