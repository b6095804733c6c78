SELECT row_id, code, product_name, categories, brands
FROM product_dump
ORDER BY row_id
LIMIT 10000
