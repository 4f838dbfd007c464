-- The latest version of each key, normalised, before any rule drops it. Nulls sort last.
SELECT
    product_id::VARCHAR AS product_id,
    trim(product_name, ' ') AS product_name,
    trim(category, ' ') AS category,
    trim(subcategory, ' ') AS subcategory,
    trim(brand, ' ') AS brand,
    unit_price,
    cost_price,
    current_stock,
    reorder_level,
    reserved_stock,
    lower(trim(product_status, ' ')) AS product_status,
    created_at,
    updated_at,
    (unit_price - cost_price) / nullif(unit_price, 0) * 100 AS profit_margin_pct
FROM products AS raw
QUALIFY row_number() OVER (
    PARTITION BY raw.product_id
    ORDER BY
        raw.updated_at DESC, trim(raw.product_name, ' ') DESC, trim(raw.category, ' ') DESC,
        trim(raw.subcategory, ' ') DESC, trim(raw.brand, ' ') DESC, raw.unit_price DESC,
        raw.cost_price DESC, raw.current_stock DESC, raw.reorder_level DESC,
        raw.reserved_stock DESC, trim(raw.product_status, ' ') DESC, raw.created_at DESC
) = 1
