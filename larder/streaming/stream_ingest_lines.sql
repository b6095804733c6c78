-- with: file_layouts
WITH lines AS (
    SELECT
        *,
        coalesce(NOT clashes AND len(names) = len(string_split(line_text, chr(9))), false) AS fits
    FROM dump_lines
    LEFT JOIN dump_files USING (file_id)
    LEFT JOIN file_layouts USING (file_id)
)
SELECT
    file_id,
    file_name,
    count(*) FILTER (line_text <> '' AND fits) AS n_loaded,
    count(*) FILTER (line_text <> '' AND NOT fits) AS n_quarantined,
    count(*) FILTER (line_text = '') AS n_empty
FROM lines
GROUP BY file_id, file_name
