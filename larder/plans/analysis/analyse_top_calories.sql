-- with: cleaned_products
SELECT categories, product_name, calories
FROM cleaned_products
WHERE calories IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY categories ORDER BY calories DESC, product_name) = 1
