-- The nearest-rank quartiles of each category and nutrient with at least 50 amounts.
-- with: nutrient_amounts
SELECT
    categories,
    nutrient,
    list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
    list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
FROM nutrient_amounts
GROUP BY categories, nutrient
HAVING count(*) >= 50
