WITH RECURSIVE above (tag, ancestor_tag) AS (
    SELECT tag, parent_tag FROM category_tree
    UNION
    SELECT above.tag, up.parent_tag FROM above JOIN category_tree AS up ON up.tag = ancestor_tag
),
uses AS (
    SELECT DISTINCT row_id, trim(unnest(string_split(categories_tags, ',')), ' ') AS tag
    FROM product_dump
),
parents AS (SELECT parent_tag AS tag FROM category_tree WHERE parent_tag IS NOT NULL),
counts AS (
    SELECT tag, count(row_id) AS n_rows
    FROM (
        SELECT * FROM uses WHERE tag <> ''
        UNION ALL BY NAME SELECT tag FROM category_tree
        UNION ALL BY NAME SELECT tag FROM parents
    )
    GROUP BY tag
),
audit AS (
    SELECT
        tag,
        CASE
            WHEN tag NOT IN (SELECT tag FROM category_tree)
                THEN if(tag IN (FROM parents), 'undefined_parent', 'unknown')
            WHEN tag IN (SELECT tag FROM above WHERE tag = ancestor_tag) THEN 'cycle'
            WHEN n_rows = 0 AND tag NOT IN (FROM parents) THEN 'unused'
        END AS problem,
        n_rows
    FROM counts
)
SELECT * FROM audit WHERE problem IS NOT NULL
