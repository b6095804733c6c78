WITH counted AS (
    SELECT
        *,
        CAST(len(string_split(header_line, chr(9))) AS INTEGER) AS expected_cells,
        CAST(len(string_split(line_text, chr(9))) AS INTEGER) AS found_cells
    FROM dump_lines
    LEFT JOIN dump_files USING (file_id)
)
SELECT
    line_id,
    file_id,
    CASE
        WHEN header_line IS NULL THEN 'no_header'
        WHEN line_text = '' THEN 'empty'
        WHEN found_cells < expected_cells THEN 'too_few'
        WHEN found_cells > expected_cells THEN 'too_many'
    END AS reason,
    expected_cells,
    found_cells,
    line_text
FROM counted
WHERE reason IS NOT NULL
