-- levenshtein counts bytes here, so it only narrows down the pairs to test by code points.
-- with: cleaned_products
WITH pairs AS (
    SELECT
        a.row_id AS row_id_a,
        b.row_id AS row_id_b,
        a.product_name AS name_a,
        b.product_name AS name_b,
        lower(a.product_name) AS x,
        lower(b.product_name) AS y
    FROM cleaned_products AS a
    JOIN cleaned_products AS b USING (categories, brands)
    WHERE a.row_id < b.row_id
)
SELECT row_id_a, row_id_b, name_a, name_b, CAST(x <> y AS INTEGER) AS n_edits
FROM pairs
WHERE CASE WHEN abs(length(x) - length(y)) <= 1 AND levenshtein(x, y) <= 4 THEN list_bool_or([
    left(x, n) = left(y, n) AND (x[n + 2:] IN (y[n + 1:], y[n + 2:]) OR x[n + 1:] = y[n + 2:])
    FOR n IN generate_series(0, length(x))
]) END
