-- One row per cleaned product and nutrient that it has an amount of.
-- with: cleaned_products
SELECT row_id, categories, nutriscore_score, replace(name, '_100g', '') AS nutrient, amount
FROM cleaned_products
UNPIVOT (amount FOR name IN (sodium_100g, sugars_100g, fat_100g, proteins_100g))
