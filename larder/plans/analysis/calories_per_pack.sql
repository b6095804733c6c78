-- with: cleaned_products
SELECT
    row_id,
    product_name,
    categories,
    coalesce(TRY_CAST(size['count'] AS INTEGER), 1) AS n_items,
    TRY_CAST(replace(size['number'], ',', '.') AS DOUBLE) * n_items
        * MAP {'g': 1, 'kg': 1000, 'ml': 1, 'cl': 10, 'dl': 100, 'l': 1000}[size['unit']]
        AS net_amount,
    if(size['unit'] LIKE '%g', 'g', 'ml') AS unit,
    CASE
        WHEN least(sugars_100g, fat_100g, proteins_100g) >= 0
            AND greatest(sugars_100g, fat_100g, proteins_100g) <= 100
        THEN calories * net_amount / 100
    END AS pack_calories
FROM (
    SELECT
        *,
        regexp_extract(
            lower(product_name),
            '(?:^|[^\pL\pN.,/])(?:(\d{1,3}) ?[x\xd7] ?)?'
                || '(0,\d{1,9}|\d{1,9}(?:\.\d{1,9}|,\d{1,2})?) ?(k?g|[mcd]?l)(?:$|[^\pL\pN])',
            ['count', 'number', 'unit']
        ) AS size
    FROM cleaned_products
)
WHERE net_amount > 0
