SELECT
    brands,
    CAST(CAST(edited_at AS DATE) AS TIMESTAMP) AS day_start,
    count(DISTINCT edit_id) AS n_edits,
    count(DISTINCT code) AS n_products,
    count(DISTINCT edit_id) FILTER (received_at > edited_at + INTERVAL 48 HOUR) AS n_late
FROM product_edits
WHERE NOT is_delete AND brands IS NOT NULL
GROUP BY brands, day_start
