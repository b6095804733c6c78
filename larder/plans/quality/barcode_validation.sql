SELECT
    row_id,
    code,
    CASE
        WHEN coalesce(trim(code, ' '), '') = '' THEN 'missing'
        WHEN regexp_matches(code, '[^0-9]') THEN 'not_digits'
        WHEN trim(code, '0') = '' THEN 'placeholder'
        WHEN length(code) NOT IN (8, 12, 13, 14) THEN 'bad_length'
        WHEN list_sum([
            CAST(code[-place] AS INTEGER) * (3 - 2 * (place % 2))
            FOR place IN generate_series(1, length(code))
        ]) % 10 <> 0 THEN 'bad_check_digit'
        ELSE 'valid'
    END AS status
FROM product_dump
