-- with: cleaned_products
SELECT brands, count(*) AS product_count
FROM cleaned_products
WHERE brands IS NOT NULL
GROUP BY brands
