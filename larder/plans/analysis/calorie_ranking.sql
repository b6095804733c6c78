-- with: cleaned_products
SELECT
    product_name,
    categories,
    calories,
    CASE WHEN calories IS NOT NULL THEN rank() OVER most_first END AS calorie_rank
FROM cleaned_products
WINDOW most_first AS (ORDER BY calories DESC NULLS LAST)
