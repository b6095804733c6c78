-- with: read_tab_files, winning_edits
WITH listings AS (
    SELECT false AS is_line, * FROM product_dump
    UNION ALL
    SELECT true, parsed.* EXCLUDE file_id
    FROM read_tab_files AS parsed
    JOIN dump_lines USING (line_id, file_id)
    JOIN dump_files USING (file_id)
    WHERE len(string_split(line_text, chr(9))) = len(string_split(header_line, chr(9)))
),
merged AS (
    SELECT
        code,
        arg_min(
            CASE
                WHEN trim(COLUMNS(* EXCLUDE (is_line, row_id, code)), ' ') <> ''
                THEN COLUMNS(* EXCLUDE (is_line, row_id, code))
            END,
            (is_line, row_id)
        ),
        if(bool_and(is_line), 'file', 'dump') AS origin
    FROM listings
    GROUP BY code
),
file_cells AS (
    SELECT code, name
    FROM (UNPIVOT listings ON COLUMNS(* EXCLUDE (is_line, row_id, code)))
    WHERE trim(value, ' ') <> ''
    GROUP BY code, name
    HAVING bool_and(is_line)
)
SELECT *
FROM (
    SELECT
        *,
        (SELECT CAST(count(*) AS INTEGER) FROM file_cells WHERE code = merged.code) AS n_file_cells
    FROM merged
    ANTI JOIN winning_edits USING (code)
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (edit_id, edited_at, received_at, is_delete), 'edit' AS origin, 0 AS n_file_cells
    FROM winning_edits
    WHERE NOT is_delete
)
WHERE trim(code, ' 0') <> ''
