WITH digits AS (
    SELECT code, product_name, coalesce(nullif(ltrim(code, '0'), ''), '0') AS bare_code
    FROM product_dump
    WHERE regexp_full_match(code, '[0-9]+')
), colliding AS (
    SELECT bare_code, string_agg(code, ',' ORDER BY length(code)) AS codes
    FROM (SELECT DISTINCT bare_code, code FROM digits)
    GROUP BY bare_code
    HAVING count(*) > 1
)
SELECT bare_code, codes, count(*) AS n_rows, count(DISTINCT product_name) AS n_names
FROM colliding
JOIN digits USING (bare_code)
GROUP BY bare_code, codes
