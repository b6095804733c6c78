-- The first row of each barcode.
SELECT * EXCLUDE row_id
FROM product_dump
WHERE code IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY code)
