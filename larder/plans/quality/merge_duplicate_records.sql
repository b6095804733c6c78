SELECT
    code,
    arg_min(
        COLUMNS(* EXCLUDE (row_id, code)),
        CASE WHEN trim(COLUMNS(* EXCLUDE (row_id, code)), ' ') <> '' THEN row_id END
    ) AS '\0',
    count(*) AS n_rows
FROM product_dump
WHERE trim(code, ' 0') <> ''
GROUP BY code
