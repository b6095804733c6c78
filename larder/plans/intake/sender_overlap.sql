-- with: read_tab_files, starting_catalog
SELECT
    file_id,
    count(*) AS n_lines,
    count(*) FILTER (verdict = 'uncoded') AS n_uncoded,
    count(*) FILTER (verdict = 'new') AS n_new,
    count(*) FILTER (verdict = 'agreeing') AS n_agreeing,
    count(*) FILTER (verdict = 'conflicting') AS n_conflicting
FROM (
    SELECT
        file_id,
        CASE
            WHEN coalesce(trim(line.code, ' 0'), '') = '' THEN 'uncoded'
            WHEN listed.code IS NULL THEN 'new'
            WHEN line.product_name <> listed.product_name
                OR line.categories <> listed.categories
                OR line.brands <> listed.brands
                THEN 'conflicting'
            ELSE 'agreeing'
        END AS verdict
    FROM read_tab_files AS line
    LEFT JOIN starting_catalog AS listed ON line.code = listed.code
)
GROUP BY file_id
