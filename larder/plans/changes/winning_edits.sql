-- The last edit made to each barcode.
SELECT *
FROM product_edits
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY edited_at DESC, edit_id DESC) = 1
