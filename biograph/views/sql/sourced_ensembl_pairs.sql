-- The lines of the pair files with their source.
-- uses: well_formed_lines
SELECT file_name, line_no, f[1] AS ensembl_id_1, f[2] AS ensembl_id_2, 'human_interactome' AS source
FROM well_formed_lines
WHERE feed = 'interactome'
