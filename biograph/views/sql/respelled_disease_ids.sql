-- Disease ids as published and respelled.
-- uses: well_formed_lines
SELECT file_name, line_no, f[4] AS disease_id, replace(f[4], ':', '_') AS respelled_id
FROM well_formed_lines
WHERE feed = 'ctd'
