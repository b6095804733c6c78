-- with: typed_edits, winning_edits
SELECT
    categories,
    avg(sodium_100g) AS avg_sodium,
    avg(sugars_100g) AS avg_sugars,
    avg(fat_100g) AS avg_fat,
    avg(proteins_100g) AS avg_proteins,
    count(*) AS product_count
FROM typed_edits
SEMI JOIN winning_edits USING (edit_id)
WHERE NOT is_delete AND product_name IS NOT NULL AND categories IS NOT NULL
GROUP BY categories
