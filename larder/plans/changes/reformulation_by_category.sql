-- with: typed_products, typed_edits
WITH earlier AS (
    FROM typed_products QUALIFY row_id = min(row_id) OVER (PARTITION BY code)
),
later AS (
    FROM typed_edits
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY edited_at DESC, edit_id DESC) = 1
),
amounts AS (
    SELECT
        categories,
        unnest(['sodium', 'sugars', 'fat', 'proteins']) AS nutrient,
        unnest([a.sodium_100g, a.sugars_100g, a.fat_100g, a.proteins_100g]) AS was,
        unnest([b.sodium_100g, b.sugars_100g, b.fat_100g, b.proteins_100g]) AS became
    FROM earlier AS a
    JOIN later AS b USING (code, product_name, categories)
    WHERE NOT is_delete
)
SELECT
    categories,
    nutrient,
    count(*) AS product_count,
    count(*) FILTER (became < was AND NOT corrected) AS n_lowered,
    count(*) FILTER (became > was AND NOT corrected) AS n_raised,
    count(*) FILTER (corrected) AS n_corrected,
    avg(became - was) FILTER (NOT corrected) AS avg_change
FROM (
    SELECT
        *, greatest(was, became) > 10 * least(was, became) AND abs(became - was) >= 1 AS corrected
    FROM amounts
    WHERE was BETWEEN 0 AND 100 AND became BETWEEN 0 AND 100
)
GROUP BY categories, nutrient
