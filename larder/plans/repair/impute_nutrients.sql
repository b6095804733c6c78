-- with: cleaned_products
WITH filled AS (
    SELECT
        row_id,
        categories,
        coalesce(
            COLUMNS('.*_100g'),
            median(COLUMNS('.*_100g')) OVER (PARTITION BY categories),
            median(COLUMNS('.*_100g')) OVER ()
        ) AS '\0',
        list_count([sodium_100g, sugars_100g, fat_100g, proteins_100g]) AS n_own
    FROM cleaned_products
)
SELECT
    * EXCLUDE n_own,
    CAST(list_count([sodium_100g, sugars_100g, fat_100g, proteins_100g]) - n_own AS INTEGER)
        AS n_imputed
FROM filled
