-- with: complete_listings
SELECT
    row_id,
    code,
    CASE
        WHEN product_name IS NULL THEN 'missing_name'
        WHEN categories IS NULL THEN 'missing_categories'
        WHEN brands IS NULL THEN 'missing_brands'
        WHEN first_row_id < row_id THEN 'duplicate_code'
        WHEN trim(product_name, ' ') = '' THEN 'blank_name'
        WHEN states IS NULL THEN 'missing_states'
        WHEN contains(states, 'discontinued') THEN 'discontinued'
    END AS reason,
    CASE WHEN first_row_id < row_id THEN first_row_id END AS duplicate_of
FROM product_dump
LEFT JOIN (SELECT row_id, first_row_id FROM complete_listings) USING (row_id)
WHERE reason IS NOT NULL
