-- with: cleaned_products
SELECT
    row_id,
    categories,
    calories,
    avg(calories) OVER peers AS category_avg_calories,
    (rank() OVER (peers ORDER BY calories) - 1) / count(*) OVER peers AS share_below
FROM cleaned_products
WHERE calories IS NOT NULL
WINDOW peers AS (PARTITION BY categories)
