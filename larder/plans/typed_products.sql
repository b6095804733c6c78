-- The dump with its numbers and its creation time converted; null where a cell has another form.
SELECT
    * EXCLUDE (
        nutriscore_score, sodium_100g, sugars_100g, fat_100g, proteins_100g, created_datetime
    ),
    CASE
        WHEN regexp_full_match(nutriscore_score, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(nutriscore_score AS INTEGER)
    END AS nutriscore_score,
    CASE
        WHEN regexp_full_match(COLUMNS('.*_100g'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(COLUMNS('.*_100g') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('.*_100g') AS DOUBLE)
    END AS '\0',
    CASE
        WHEN regexp_full_match(created_datetime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
            AND created_datetime NOT LIKE '0000%'
        THEN try_strptime(created_datetime, '%Y-%m-%dT%H:%M:%SZ')
    END AS created_datetime
FROM product_dump
