-- with: nutrient_amounts
SELECT
    categories,
    nutrient,
    count(*) AS product_count,
    CASE
        WHEN count(DISTINCT amount) > 1 AND count(DISTINCT nutriscore_score) > 1
        THEN corr(amount, nutriscore_score)
    END AS correlation
FROM nutrient_amounts
WHERE nutriscore_score IS NOT NULL AND amount BETWEEN 0 AND 100
GROUP BY categories, nutrient
HAVING count(*) >= 50
