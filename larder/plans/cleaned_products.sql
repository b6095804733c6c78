-- The first row of each name and category.
-- with: typed_products
SELECT
    *,
    4 * (sugars_100g + proteins_100g) + 9 * fat_100g AS calories,
    CAST(year(created_datetime) AS INTEGER) AS year
FROM typed_products
WHERE product_name IS NOT NULL AND categories IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY product_name, categories)
