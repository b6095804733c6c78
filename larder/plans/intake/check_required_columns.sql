-- with: file_layouts
WITH needs AS (
    SELECT
        file_id,
        unnest(['clean', 'store', 'analyse']) AS job,
        unnest([
            ['product_name', 'categories'],
            ['product_name', 'categories', 'brands'],
            ['product_name', 'categories', 'brands',
             'sodium_100g', 'sugars_100g', 'fat_100g', 'proteins_100g']
        ]) AS needed
    FROM dump_files
)
SELECT
    file_id,
    job,
    coalesce(array_to_string([one FOR one IN needed IF one NOT IN coalesce(names, [])], ','), '')
        AS missing_columns,
    missing_columns = '' AS is_complete,
    (SELECT count(*) FROM dump_lines WHERE dump_lines.file_id = needs.file_id) AS n_lines
FROM needs
LEFT JOIN file_layouts USING (file_id)
