SELECT column_name, unnest(figures)
FROM (
    SELECT {
        'n_rows': count(*),
        'n_null': count(*) - count(COLUMNS(* EXCLUDE row_id)),
        'n_blank': count(CASE WHEN trim(COLUMNS(* EXCLUDE row_id), ' ') = '' THEN 1 END),
        'n_distinct': count(DISTINCT COLUMNS(* EXCLUDE row_id)),
        'max_length': CAST(max(length(COLUMNS(* EXCLUDE row_id))) AS INTEGER)
    } AS '\0'
    FROM product_dump
)
UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
