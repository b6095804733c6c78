-- with: typed_edits
SELECT
    categories,
    edit_id,
    product_name,
    4 * (sugars_100g + proteins_100g) + 9 * fat_100g AS calories
FROM typed_edits
WHERE NOT is_delete AND product_name IS NOT NULL AND categories IS NOT NULL AND calories IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY categories ORDER BY calories DESC, edit_id DESC) = 1
