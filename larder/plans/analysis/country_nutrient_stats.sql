-- with: cleaned_products
WITH sales AS (
    SELECT DISTINCT row_id, lower(trim(entry, ' ')) AS country, COLUMNS('.*_100g')
    FROM (SELECT *, unnest(string_split(countries, ',')) AS entry FROM cleaned_products)
)
SELECT
    country,
    count(*) AS product_count,
    avg(sodium_100g) AS avg_sodium,
    avg(sugars_100g) AS avg_sugars,
    avg(fat_100g) AS avg_fat,
    avg(proteins_100g) AS avg_proteins
FROM sales
WHERE country <> ''
GROUP BY country
