-- with: cleaned_products
SELECT product_name, categories, brands, nutriscore_score, nutriscore_grade
FROM cleaned_products
WHERE nutriscore_score <= 3
