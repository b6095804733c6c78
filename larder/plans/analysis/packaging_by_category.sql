-- with: cleaned_products
WITH uses AS (
    SELECT
        row_id,
        categories,
        lower(trim(entry, ' ')) AS pack_type,
        count(DISTINCT row_id) OVER (PARTITION BY categories) AS n_packed
    FROM (SELECT *, unnest(string_split(packaging, ',')) AS entry FROM cleaned_products)
    WHERE trim(entry, ' ') <> ''
)
SELECT
    categories,
    pack_type,
    count(DISTINCT row_id) AS product_count,
    product_count / n_packed AS product_share
FROM uses
GROUP BY categories, pack_type, n_packed
