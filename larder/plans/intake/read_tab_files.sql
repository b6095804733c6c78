-- with: file_layouts
WITH lines AS (
    SELECT *, [nullif(cell, '') FOR cell IN string_split(line_text, chr(9))] AS cells
    FROM dump_lines
    JOIN file_layouts USING (file_id)
    WHERE line_text <> '' AND NOT clashes
)
SELECT
    line_id,
    file_id,
    cells[list_position(names, 'code')] AS code,
    cells[list_position(names, 'product_name')] AS product_name,
    cells[list_position(names, 'categories')] AS categories,
    cells[list_position(names, 'categories_tags')] AS categories_tags,
    cells[list_position(names, 'brands')] AS brands,
    cells[list_position(names, 'packaging')] AS packaging,
    cells[list_position(names, 'countries')] AS countries,
    cells[list_position(names, 'states')] AS states,
    cells[list_position(names, 'nutriscore_score')] AS nutriscore_score,
    cells[list_position(names, 'nutriscore_grade')] AS nutriscore_grade,
    cells[list_position(names, 'sodium_100g')] AS sodium_100g,
    cells[list_position(names, 'sugars_100g')] AS sugars_100g,
    cells[list_position(names, 'fat_100g')] AS fat_100g,
    cells[list_position(names, 'proteins_100g')] AS proteins_100g,
    cells[list_position(names, 'nutriments')] AS nutriments,
    cells[list_position(names, 'created_datetime')] AS created_datetime
FROM lines
