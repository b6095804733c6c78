SELECT *, count(*) OVER (PARTITION BY safe_name) AS n_spellings
FROM (
    SELECT
        categories,
        CASE
            WHEN coalesce(categories, '') = '' THEN 'Unknown'
            ELSE left(regexp_replace(categories, '[^\p{L}\p{N}_ -]', '', 'g'), 100)
        END AS safe_name,
        count(*) AS n_rows
    FROM product_dump
    GROUP BY categories
)
