-- with: cleaned_products
SELECT
    row_id,
    product_name,
    categories,
    nutriscore_score,
    nutriscore_grade,
    CASE
        WHEN nutriscore_score <= -1 THEN 'a'
        WHEN nutriscore_score <= 2 THEN 'b'
        WHEN nutriscore_score <= 10 THEN 'c'
        WHEN nutriscore_score <= 18 THEN 'd'
        ELSE 'e'
    END AS implied_grade,
    CASE
        WHEN NOT regexp_full_match(coalesce(nutriscore_grade, ''), '[a-eA-E]') THEN 'missing'
        WHEN lower(nutriscore_grade) < implied_grade THEN 'too_good'
        WHEN lower(nutriscore_grade) > implied_grade THEN 'too_poor'
    END AS kind
FROM cleaned_products
WHERE nutriscore_score IS NOT NULL AND kind IS NOT NULL
