-- with: starting_catalog, upsert_catalog
WITH compared AS (
    SELECT
        code,
        CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END
            AS kind,
        [key FOR key IN json_keys(earlier) IF (earlier ->> key) IS DISTINCT FROM (later ->> key)]
            AS differing
    FROM (SELECT code, to_json(starting_catalog) AS earlier FROM starting_catalog)
    FULL JOIN (SELECT code, to_json(upsert_catalog) AS later FROM upsert_catalog) USING (code)
)
SELECT
    code,
    kind,
    CASE WHEN kind = 'changed' THEN array_to_string(differing, ',') END AS changed_columns
FROM compared
WHERE kind <> 'changed' OR len(differing) > 0
