-- The rows with a name, a category and a brand, each with the first such row of its barcode.
SELECT
    *,
    min(row_id) OVER (PARTITION BY code) AS first_row_id,
    coalesce(trim(product_name, ' ') <> '' AND NOT contains(states, 'discontinued'), false)
        AS on_sale
FROM product_dump
WHERE product_name IS NOT NULL AND categories IS NOT NULL AND brands IS NOT NULL
