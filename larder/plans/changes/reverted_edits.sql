-- with: listing_changes
SELECT
    code,
    valid_from AS edited_at,
    lead(valid_from) OVER timeline AS reverted_at,
    CASE WHEN state IS NOT NULL THEN concat_ws(
        ',',
        CASE WHEN state[1] IS DISTINCT FROM earlier[1] THEN 'product_name' END,
        CASE WHEN state[2] IS DISTINCT FROM earlier[2] THEN 'categories' END,
        CASE WHEN state[3] IS DISTINCT FROM earlier[3] THEN 'brands' END
    ) END AS changed_columns
FROM listing_changes
WINDOW timeline AS (PARTITION BY code ORDER BY valid_from NULLS FIRST)
QUALIFY earlier IS NOT NULL AND earlier IS NOT DISTINCT FROM lead(state) OVER timeline
