-- with: normalize_column_names
WITH cells AS (
    SELECT
        file_id,
        generate_subscripts(string_split(line_text, chr(9)), 1) - 1 AS ordinal,
        unnest(string_split(line_text, chr(9))) AS cell
    FROM dump_lines
), kinds AS (
    SELECT
        file_id,
        ordinal,
        regexp_full_match(cell, ' *[+-]?\d+ *') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
            AS is_bigint,
        is_bigint AND TRY_CAST(cell AS INTEGER) IS NOT NULL AS is_int,
        cell IN ('NaN', 'Infinity', '-Infinity') OR (
            regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false)
        ) AS is_double,
        regexp_full_match(cell, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
            AND cell NOT LIKE '0000%'
            AND try_strptime(cell, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL AS is_time
    FROM cells
    WHERE cell <> ''
)
SELECT
    header.file_id,
    header.ordinal,
    raw_name,
    CASE
        WHEN bool_and(is_int) THEN 'int'
        WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double'
        WHEN bool_and(is_time) THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(kinds.ordinal) AS n_values
FROM normalize_column_names AS header
LEFT JOIN kinds USING (file_id, ordinal)
GROUP BY header.file_id, header.ordinal, raw_name
