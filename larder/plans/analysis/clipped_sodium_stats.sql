-- with: cleaned_products
WITH RECURSIVE passes (categories, n_values, kept) AS (
    SELECT categories, count(*), list(sodium_100g)
    FROM cleaned_products
    WHERE sodium_100g IS NOT NULL
    GROUP BY categories
    HAVING count(*) >= 50
    UNION
    SELECT categories, n_values, [amount FOR amount IN kept IF abs(amount - mean) <= 3 * deviation]
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE list_min(kept) < list_max(kept)
)
SELECT
    categories,
    n_values,
    len(kept) AS n_kept,
    list_min(kept) AS min_sodium,
    list_max(kept) AS max_sodium,
    list_avg(kept) AS avg_sodium
FROM passes
QUALIFY len(kept) = min(len(kept)) OVER (PARTITION BY categories)
