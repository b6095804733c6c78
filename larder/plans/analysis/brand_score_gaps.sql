-- with: cleaned_products
SELECT
    brands,
    count(*) AS product_count,
    avg(nutriscore_score) AS avg_score,
    avg(norm) AS expected_score,
    avg_score - expected_score AS score_gap
FROM (
    SELECT brands, nutriscore_score, avg(nutriscore_score) OVER (PARTITION BY categories) AS norm
    FROM cleaned_products
    WHERE nutriscore_score IS NOT NULL
)
WHERE brands IS NOT NULL
GROUP BY brands
HAVING count(*) >= 10
