-- with: cleaned_products, category_ancestors
WITH own AS (
    SELECT row_id, trim(unnest(string_split(categories_tags, ',')), ' ') AS tag
    FROM cleaned_products
), memberships AS (
    SELECT row_id, tag FROM own WHERE tag <> ''
    UNION
    SELECT row_id, ancestor_tag FROM own JOIN category_ancestors USING (tag) WHERE tag <> ''
)
SELECT
    tag,
    count(*) AS product_count,
    avg(sodium_100g) AS avg_sodium,
    avg(sugars_100g) AS avg_sugars,
    avg(fat_100g) AS avg_fat,
    avg(proteins_100g) AS avg_proteins
FROM memberships
JOIN cleaned_products USING (row_id)
GROUP BY tag
