-- Each moment at which a barcode's name, category or brand changed, or it was deleted.
-- with: starting_catalog
WITH events AS (
    SELECT code, NULL AS valid_from, [product_name, categories, brands] AS state
    FROM starting_catalog
    UNION ALL
    SELECT code, edited_at, CASE WHEN NOT is_delete THEN [product_name, categories, brands] END
    FROM product_edits
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, edited_at ORDER BY edit_id DESC) = 1
)
SELECT *, lag(state) OVER (PARTITION BY code ORDER BY valid_from NULLS FIRST) AS earlier
FROM events
QUALIFY state IS DISTINCT FROM earlier
