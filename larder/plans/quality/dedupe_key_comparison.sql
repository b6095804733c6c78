WITH sizes (dedupe_key, n_rows) AS (
    SELECT 'code', count(*) FROM product_dump GROUP BY code
    UNION ALL
    SELECT 'name_categories', count(*) FROM product_dump GROUP BY product_name, categories
    UNION ALL
    SELECT 'name_code', count(*) FROM product_dump GROUP BY product_name, code
    UNION ALL
    SELECT 'all_cells', n
    FROM (SELECT * EXCLUDE row_id, count(*) AS n FROM product_dump GROUP BY ALL)
)
SELECT
    dedupe_key,
    count(n_rows) AS n_kept,
    (SELECT count(*) FROM product_dump) - count(n_rows) AS n_removed,
    count(*) FILTER (n_rows > 1) AS n_repeated_keys,
    coalesce(max(n_rows), 0) AS largest_group
FROM (VALUES ('code'), ('name_categories'), ('name_code'), ('all_cells')) AS keys (dedupe_key)
LEFT JOIN sizes USING (dedupe_key)
GROUP BY dedupe_key
