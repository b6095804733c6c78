-- with: typed_products, parse_nutriments
WITH cells AS (
    SELECT
        row_id,
        unnest(['sodium', 'sugars', 'fat', 'proteins']) AS nutrient,
        unnest([raw.sodium_100g, raw.sugars_100g, raw.fat_100g, raw.proteins_100g]) AS cell_text,
        unnest([t.sodium_100g, t.sugars_100g, t.fat_100g, t.proteins_100g]) AS strict_value,
        unnest([sodium, sugars, fat, proteins]) AS json_value
    FROM product_dump AS raw
    JOIN typed_products AS t USING (row_id)
    JOIN parse_nutriments USING (row_id)
),
gaps AS (
    SELECT
        *,
        regexp_extract(
            lower(cell_text),
            '^\s*(<?)\s*(0,\d{1,9}|\d{1,9}(?:\.\d{1,9}|,\d{1,2})?)\s*(m?g|)\s*$',
            ['sign', 'number', 'unit']
        ) AS parts,
        TRY_CAST(replace(parts['number'], ',', '.') AS DOUBLE) / if(parts['unit'] = 'mg', 1000, 1)
            AS grams
    FROM cells
    WHERE strict_value IS NULL AND (json_value IS NOT NULL OR trim(cell_text, ' ') <> '')
)
SELECT
    row_id,
    nutrient,
    cell_text,
    CASE
        WHEN grams IS NOT NULL AND parts['sign'] = '' THEN 'notation'
        WHEN json_value IS NOT NULL THEN 'json'
        WHEN grams IS NOT NULL THEN 'limit'
        WHEN regexp_full_match(lower(cell_text), '\s*traces?\s*') THEN 'traces'
        ELSE 'unreadable'
    END AS method,
    CASE method
        WHEN 'notation' THEN grams
        WHEN 'json' THEN json_value
        WHEN 'limit' THEN grams / 2
        WHEN 'traces' THEN 0
    END AS amount,
    amount BETWEEN 0 AND 100 AS is_possible
FROM gaps
