-- with: starting_catalog, winning_edits
SELECT * FROM starting_catalog ANTI JOIN winning_edits USING (code)
UNION ALL BY NAME
SELECT * EXCLUDE (edited_at, received_at, is_delete) FROM winning_edits WHERE NOT is_delete
