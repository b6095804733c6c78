-- Merging an object into an empty one leaves out its null fields.
SELECT
    row_id,
    CAST(json_merge_patch('{}', to_json(struct_pack(*COLUMNS(* EXCLUDE row_id)))) AS VARCHAR)
        AS json_text
FROM product_dump
