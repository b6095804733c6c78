-- with: cleaned_products
SELECT categories, count(*) AS count
FROM cleaned_products
GROUP BY categories
