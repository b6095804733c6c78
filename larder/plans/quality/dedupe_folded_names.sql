WITH folded AS (
    SELECT
        *,
        trim(
            regexp_replace(
                lower(nfc_normalize(COLUMNS('^(product_name|categories)$'))),
                '[ \t\n\r\x{a0}]+', ' ', 'g'
            ),
            ' '
        ) AS 'folded_\1'
    FROM product_dump
)
SELECT
    min(row_id) AS row_id,
    arg_min(product_name, row_id) AS product_name,
    arg_min(categories, row_id) AS categories,
    count(*) AS n_rows,
    count(DISTINCT (product_name, categories)) AS n_spellings
FROM folded
WHERE folded_product_name <> '' AND folded_categories <> ''
GROUP BY folded_product_name, folded_categories
