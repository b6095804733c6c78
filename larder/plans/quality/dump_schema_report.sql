WITH columns AS (
    SELECT column_name, CAST(row_number() OVER () - 1 AS INTEGER) AS ordinal
    FROM (DESCRIBE SELECT * EXCLUDE row_id FROM product_dump)
),
cells AS (
    SELECT
        name AS column_name,
        CASE
            WHEN regexp_full_match(value, ' *[+-]?\d+ *') AND TRY_CAST(value AS BIGINT) IS NOT NULL
            THEN if(TRY_CAST(value AS INTEGER) IS NULL, 'bigint', 'int')
            WHEN value IN ('NaN', 'Infinity', '-Infinity') THEN 'double'
            WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(value AS DOUBLE))
            THEN 'double'
            WHEN regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
                AND value NOT LIKE '0000%'
                AND try_strptime(value, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
            THEN 'timestamp'
            ELSE 'string'
        END AS kind
    FROM (UNPIVOT product_dump ON COLUMNS(* EXCLUDE row_id))
    WHERE value <> ''
)
SELECT
    column_name,
    ordinal,
    CASE
        WHEN bool_and(kind = 'int') THEN 'int'
        WHEN bool_and(kind IN ('int', 'bigint')) THEN 'bigint'
        WHEN bool_and(kind IN ('int', 'bigint', 'double')) THEN 'double'
        WHEN bool_and(kind = 'timestamp') THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(*) FILTER (kind = 'int') AS n_int,
    count(*) FILTER (kind = 'bigint') AS n_bigint,
    count(*) FILTER (kind = 'double') AS n_double,
    count(*) FILTER (kind = 'timestamp') AS n_timestamp,
    count(*) FILTER (kind = 'string') AS n_string
FROM columns
LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal
