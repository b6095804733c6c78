-- with: cleaned_products
SELECT
    categories,
    brands,
    count(*) AS product_count,
    CAST(rank() OVER (PARTITION BY categories ORDER BY count(*) DESC) AS INTEGER) AS brand_rank,
    count(*) / category_size AS product_share
FROM (SELECT *, count(*) OVER (PARTITION BY categories) AS category_size FROM cleaned_products)
WHERE brands IS NOT NULL AND category_size >= 50
GROUP BY categories, brands, category_size
QUALIFY brand_rank <= 10
