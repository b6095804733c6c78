-- with: read_tab_files
SELECT
    product_name,
    categories,
    packaging,
    brands,
    CASE
        WHEN regexp_full_match(nutriscore_score, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(nutriscore_score AS INTEGER)
    END AS nutriscore_score,
    nutriscore_grade,
    CASE
        WHEN regexp_full_match(COLUMNS('.*_100g'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(COLUMNS('.*_100g') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('.*_100g') AS DOUBLE)
    END AS '\0'
FROM read_tab_files
WHERE product_name IS NOT NULL AND categories IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY product_name, categories)
