-- The column names of each file that has a header.
-- with: normalize_column_names
SELECT file_id, list(column_name ORDER BY ordinal) AS names, bool_or(clashes) AS clashes
FROM normalize_column_names
GROUP BY file_id
