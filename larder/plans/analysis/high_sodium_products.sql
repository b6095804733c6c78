-- with: cleaned_products
SELECT product_name, categories, brands, sodium_100g
FROM cleaned_products
WHERE sodium_100g > 1.0
