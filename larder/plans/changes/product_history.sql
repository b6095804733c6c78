-- with: listing_changes
SELECT
    code,
    CAST(count(state) OVER timeline AS INTEGER) AS version_no,
    state[1] AS product_name,
    state[2] AS categories,
    state[3] AS brands,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to
FROM listing_changes
WINDOW timeline AS (PARTITION BY code ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
