WITH checked AS (
    SELECT
        row_id,
        nutriments,
        CASE
            WHEN coalesce(nutriments, '') = '' THEN 'missing'
            WHEN json_type(TRY_CAST(nutriments AS JSON)) = 'OBJECT' THEN 'object'
            ELSE 'invalid'
        END AS status
    FROM product_dump
), last_fields AS (
    SELECT row_id, field.key, TRY_CAST(CAST(field.value AS VARCHAR) AS DOUBLE) AS number
    FROM checked, json_each(CASE WHEN status = 'object' THEN nutriments END) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY row_id, field.key)
)
SELECT
    row_id,
    status,
    max(number) FILTER (key = 'sodium') AS sodium,
    max(number) FILTER (key = 'sugars') AS sugars,
    max(number) FILTER (key = 'fat') AS fat,
    max(number) FILTER (key = 'proteins') AS proteins
FROM checked
LEFT JOIN (SELECT * FROM last_fields WHERE isfinite(number)) USING (row_id)
GROUP BY row_id, status
