-- with: complete_listings
SELECT code, first_row_id, row_id AS passing_row_id, product_name
FROM complete_listings
WHERE on_sale
QUALIFY row_id = min(row_id) OVER (PARTITION BY code) AND row_id > first_row_id
