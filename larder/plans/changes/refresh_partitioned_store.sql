-- with: upsert_catalog
SELECT
    CASE
        WHEN categories = '' THEN 'Unknown'
        ELSE left(regexp_replace(categories, '[^\p{L}\p{N}_ -]', '', 'g'), 100)
    END AS categories,
    CASE
        WHEN regexp_full_match(created_datetime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
            AND created_datetime NOT LIKE '0000%'
        THEN CAST(year(try_strptime(created_datetime, '%Y-%m-%dT%H:%M:%SZ')) AS INTEGER)
    END AS year,
    count(*) AS product_count
FROM upsert_catalog
WHERE product_name IS NOT NULL AND categories IS NOT NULL AND brands IS NOT NULL
GROUP BY 1, 2
