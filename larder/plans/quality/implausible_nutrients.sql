-- with: typed_products
SELECT row_id, replace(name, '_100g', '_range') AS rule_name, code, amount
FROM typed_products
UNPIVOT (amount FOR name IN (sodium_100g, sugars_100g, fat_100g, proteins_100g))
WHERE amount < 0 OR amount > CASE WHEN name = 'sodium_100g' THEN 1000 ELSE 100 END
UNION ALL
SELECT row_id, 'total_over_100', code, (sugars_100g + fat_100g) + proteins_100g AS amount
FROM typed_products
WHERE amount > 100
