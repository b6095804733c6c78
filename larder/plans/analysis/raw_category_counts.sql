SELECT categories, count(*) AS count
FROM product_dump
GROUP BY categories
