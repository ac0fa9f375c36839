-- The ends of each list of publications.
-- uses: well_formed_lines
SELECT file_name, line_no, string_split(f[9], '|')[1] AS first_cited,
    string_split(f[9], '|')[-1] AS last_cited
FROM well_formed_lines
WHERE feed = 'ctd'
