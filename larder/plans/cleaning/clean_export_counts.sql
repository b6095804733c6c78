-- with: complete_listings
SELECT
    (SELECT count(*) FROM product_dump) AS n_input,
    count(*) AS n_complete,
    count(*) FILTER (row_id = first_row_id) AS n_cleaned,
    count(*) FILTER (row_id = first_row_id AND on_sale) AS n_filtered,
    least(150, n_filtered) AS n_sampled
FROM complete_listings
