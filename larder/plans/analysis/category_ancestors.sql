-- No shortest path has more links than the tree has rows, which ends the walk around cycles.
WITH RECURSIVE walks (tag, ancestor_tag, n_links) AS (
    SELECT tag, parent_tag, 1 FROM category_tree
    UNION
    SELECT walks.tag, up.parent_tag, n_links + 1
    FROM walks
    JOIN category_tree AS up ON up.tag = walks.ancestor_tag
    WHERE n_links < (SELECT count(*) FROM category_tree)
)
SELECT tag, ancestor_tag, min(n_links) AS n_links
FROM walks
WHERE tag <> ancestor_tag
GROUP BY tag, ancestor_tag
