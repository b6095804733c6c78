-- with: typed_products
SELECT
    replace(name, '_100g', '') AS nutrient,
    CASE
        WHEN amount IS NULL THEN 'missing'
        WHEN amount < 0 THEN 'negative'
        WHEN amount > 100 THEN 'over_100'
        ELSE 'in_range'
    END AS band,
    CASE WHEN amount BETWEEN 0 AND 100 THEN CAST(floor(amount) AS INTEGER) END AS bin_start,
    count(*) AS n_rows
FROM typed_products
UNPIVOT INCLUDE NULLS (amount FOR name IN (sodium_100g, sugars_100g, fat_100g, proteins_100g))
GROUP BY ALL
