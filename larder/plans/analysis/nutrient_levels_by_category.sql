-- with: cleaned_products, repair_sodium_units
SELECT
    categories,
    nutrient,
    count(*) AS product_count,
    count(*) FILTER (amount <= low) AS n_low,
    count(*) FILTER (amount > low AND amount <= high) AS n_medium,
    count(*) FILTER (amount > high) AS n_high
FROM (
    SELECT
        categories,
        unnest(['sugars', 'fat', 'salt']) AS nutrient,
        unnest([sugars_100g, fat_100g, sodium_g_per_100g * 2.5]) AS amount,
        unnest([5, 3, 0.3]) AS low,
        unnest([22.5, 17.5, 1.5]) AS high
    FROM cleaned_products
    JOIN repair_sodium_units USING (row_id, categories)
)
WHERE amount BETWEEN 0 AND 100
GROUP BY categories, nutrient
HAVING count(*) >= 50
