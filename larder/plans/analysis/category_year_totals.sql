-- with: cleaned_products
SELECT
    ['category_year', 'category', 'year', 'total'][grouping(categories, year) + 1] AS grain,
    categories,
    year,
    count(*) AS product_count,
    count(DISTINCT brands) AS brand_count,
    avg(calories) AS avg_calories
FROM cleaned_products
GROUP BY CUBE (categories, year)
HAVING count(*) > 0
