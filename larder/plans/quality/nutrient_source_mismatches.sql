-- with: typed_products, parse_nutriments
SELECT
    row_id,
    nutrient,
    CASE WHEN cell_value IS NULL THEN 'json_only' ELSE 'differs' END AS kind,
    cell_value,
    json_value
FROM (
    SELECT
        row_id,
        unnest(['sodium', 'sugars', 'fat', 'proteins']) AS nutrient,
        unnest([sodium_100g, sugars_100g, fat_100g, proteins_100g]) AS cell_value,
        unnest([sodium, sugars, fat, proteins]) AS json_value
    FROM typed_products
    JOIN parse_nutriments USING (row_id)
)
WHERE json_value IS NOT NULL AND cell_value IS DISTINCT FROM json_value
