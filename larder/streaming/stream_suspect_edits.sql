-- with: typed_edits, category_quartiles
SELECT edit_id, code, categories, nutrient, amount, q1, q3
FROM (
    SELECT
        edit_id,
        code,
        categories,
        unnest(['sodium', 'sugars', 'fat', 'proteins']) AS nutrient,
        unnest([sodium_100g, sugars_100g, fat_100g, proteins_100g]) AS amount
    FROM typed_edits
    WHERE NOT is_delete
)
JOIN category_quartiles USING (categories, nutrient)
WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)
