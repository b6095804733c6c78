-- with: nutrient_amounts, category_quartiles
SELECT row_id, nutrient, categories, amount, q1, q3
FROM nutrient_amounts
JOIN category_quartiles USING (categories, nutrient)
WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)
