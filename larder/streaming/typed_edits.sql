-- Each edit once, with its nutrients converted; null where a cell holds no number.
SELECT DISTINCT
    * EXCLUDE (sodium_100g, sugars_100g, fat_100g, proteins_100g),
    CASE
        WHEN regexp_full_match(COLUMNS('.*_100g'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(COLUMNS('.*_100g') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('.*_100g') AS DOUBLE)
    END AS '\0'
FROM product_edits
