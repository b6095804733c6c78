WITH RECURSIVE firsts (row_id, first_id) AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY code)
    FROM product_dump
    WHERE trim(code, ' 0') <> ''
    UNION
    SELECT row_id, min(row_id) OVER (PARTITION BY product_name, categories)
    FROM product_dump
    WHERE trim(product_name, ' ') <> '' AND trim(categories, ' ') <> ''
), links (here, there) AS (
    SELECT row_id, first_id FROM firsts
    UNION
    SELECT first_id, row_id FROM firsts
), reached (origin, row_id) AS (
    SELECT row_id, row_id FROM product_dump
    UNION
    SELECT origin, there FROM reached JOIN links ON here = row_id WHERE there > origin
)
SELECT row_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY row_id
