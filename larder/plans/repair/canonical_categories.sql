WITH texts AS (
    SELECT
        categories,
        count(*) AS n_rows,
        regexp_replace(lower(nfc_normalize(categories)), '[ \t\n\r\xa0]+', ' ', 'g') AS folded,
        trim(regexp_replace(folded, '[ .]*,[ .,]*', ',', 'g'), ' .,') AS path
    FROM product_dump
    WHERE trim(categories, ' ') <> ''
    GROUP BY categories
),
paths AS (
    SELECT path, sum(n_rows) AS size, first(categories ORDER BY n_rows DESC, categories) AS spelling
    FROM texts
    GROUP BY path
),
completions AS (
    SELECT string_split(path, ',')[-1] AS leaf, spelling AS completion
    FROM paths
    WHERE contains(path, ',')
    QUALIFY size / sum(size) OVER (PARTITION BY leaf) >= 0.9
)
SELECT
    categories,
    coalesce(completion, spelling) AS canonical_categories,
    CASE
        WHEN completion IS NOT NULL THEN 'completed'
        WHEN spelling <> categories THEN 'respelled'
        ELSE 'canonical'
    END AS kind,
    n_rows
FROM texts
JOIN paths USING (path)
LEFT JOIN completions ON leaf = path
