-- with: cleaned_products
SELECT
    categories,
    avg(sodium_100g) AS avg_sodium,
    avg(sugars_100g) AS avg_sugars,
    avg(fat_100g) AS avg_fat,
    avg(proteins_100g) AS avg_proteins,
    count(*) AS product_count
FROM cleaned_products
GROUP BY categories
HAVING count(*) >= 50
