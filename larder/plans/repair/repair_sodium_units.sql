-- with: cleaned_products
WITH grouped AS (
    SELECT
        *,
        nullif(regexp_replace(lower(categories), '[^\p{L}\p{N}]+', '', 'g'), '') AS category,
        CASE
            WHEN sugars_100g BETWEEN 0 AND 100
                AND fat_100g BETWEEN 0 AND 100
                AND proteins_100g BETWEEN 0 AND 100
            THEN [floor(ln(grams + 1) / ln(2)) FOR grams IN [sugars_100g, fat_100g, proteins_100g]]
        END AS composition,
        CASE WHEN sodium_100g BETWEEN 0 AND 39.4 THEN sodium_100g END AS believable
    FROM cleaned_products
),
compared AS (
    SELECT
        *,
        CASE
            WHEN category IS NOT NULL AND count(believable) OVER of_category >= 5
            THEN median(believable) OVER of_category
        END AS by_category,
        CASE
            WHEN composition IS NOT NULL AND count(believable) OVER of_composition >= 5
            THEN median(believable) OVER of_composition
        END AS by_composition
    FROM grouped
    WINDOW of_category AS (PARTITION BY category), of_composition AS (PARTITION BY composition)
)
SELECT
    row_id,
    product_name,
    categories,
    sodium_100g,
    coalesce(by_category, by_composition) AS usual_sodium,
    CASE
        WHEN sodium_100g IS NULL THEN 'missing'
        WHEN sodium_100g / 1000 NOT BETWEEN 0 AND 39.4 THEN 'impossible'
        WHEN sodium_100g > 39.4 THEN 'mg'
        WHEN sodium_100g >= 1
            AND sodium_100g > if(sodium_100g % 1 = 0, 1, 10) * sqrt(1000) * usual_sodium
        THEN 'mg'
        ELSE 'g'
    END AS unit,
    CASE
        WHEN sodium_100g IS NULL THEN NULL
        WHEN believable IS NULL THEN 'physical_limit'
        WHEN by_category IS NOT NULL THEN 'category'
        WHEN by_composition IS NOT NULL THEN 'composition'
    END AS evidence,
    CASE unit WHEN 'mg' THEN sodium_100g / 1000 WHEN 'g' THEN sodium_100g END AS sodium_g_per_100g
FROM compared
