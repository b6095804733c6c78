WITH versions AS (
    SELECT * EXCLUDE row_id, count(*) AS n_copies
    FROM product_dump
    WHERE code IS NOT NULL
    GROUP BY ALL
), codes AS (
    SELECT
        code,
        CAST(sum(n_copies) AS BIGINT) AS n_rows,
        count(*) AS n_versions,
        count(DISTINCT COLUMNS(* EXCLUDE (code, n_copies))) > 1 AS '\0'
    FROM versions
    GROUP BY code
), named AS (
    SELECT
        code,
        n_rows,
        n_versions,
        CASE
            WHEN COLUMNS(* EXCLUDE (code, n_rows, n_versions))
            THEN alias(COLUMNS(* EXCLUDE (code, n_rows, n_versions)))
        END AS '\0'
    FROM codes
)
SELECT
    code,
    n_rows,
    n_versions,
    concat_ws(',', *COLUMNS(* EXCLUDE (code, n_rows, n_versions))) AS conflicting_columns
FROM named
WHERE n_rows > 1
