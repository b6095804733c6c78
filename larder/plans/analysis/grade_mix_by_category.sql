-- with: cleaned_products
SELECT
    categories,
    count(*) AS product_count,
    count(*) FILTER (nutriscore_grade IN ('a', 'A')) AS n_a,
    count(*) FILTER (nutriscore_grade IN ('b', 'B')) AS n_b,
    count(*) FILTER (nutriscore_grade IN ('c', 'C')) AS n_c,
    count(*) FILTER (nutriscore_grade IN ('d', 'D')) AS n_d,
    count(*) FILTER (nutriscore_grade IN ('e', 'E')) AS n_e,
    product_count - n_a - n_b - n_c - n_d - n_e AS n_ungraded,
    avg(nutriscore_score) AS avg_score
FROM cleaned_products
GROUP BY categories
HAVING count(*) >= 50
