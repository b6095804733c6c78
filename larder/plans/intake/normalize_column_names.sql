WITH cells AS (
    SELECT
        file_id,
        CAST(generate_subscripts(string_split(header_line, chr(9)), 1) - 1 AS INTEGER) AS ordinal,
        unnest(string_split(header_line, chr(9))) AS raw_name
    FROM dump_files
), named AS (
    SELECT
        *,
        translate(
            regexp_replace(raw_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
            ' .',
            '__'
        ) AS column_name
    FROM cells
)
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS clashes
FROM named
