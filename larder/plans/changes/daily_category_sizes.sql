-- with: listing_changes
WITH moves AS (
    SELECT CAST(valid_from AS DATE) AS day, state, earlier
    FROM listing_changes
    WHERE state[2] IS DISTINCT FROM earlier[2]
)
SELECT
    categories,
    day,
    count(*) FILTER (step = 1) AS n_entered,
    count(*) FILTER (step = -1) AS n_left,
    CAST(sum(sum(step)) OVER (PARTITION BY categories ORDER BY day NULLS FIRST) AS BIGINT)
        AS product_count
FROM (
    SELECT state[2] AS categories, day, 1 AS step FROM moves
    UNION ALL
    SELECT earlier[2], day, -1 FROM moves
    UNION ALL
    SELECT categories, day, 0
    FROM (SELECT DISTINCT state[2] AS categories FROM moves),
        (SELECT DISTINCT CAST(edited_at AS DATE) AS day FROM product_edits)
)
WHERE categories IS NOT NULL
GROUP BY categories, day
QUALIFY day IS NOT NULL
