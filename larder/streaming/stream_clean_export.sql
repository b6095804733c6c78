SELECT DISTINCT edit_id, code, product_name, brands, categories, countries
FROM product_edits
WHERE NOT is_delete
    AND categories IS NOT NULL
    AND brands IS NOT NULL
    AND trim(product_name, ' ') <> ''
    AND NOT contains(states, 'discontinued')
