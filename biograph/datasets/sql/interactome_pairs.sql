-- The distinct ordered Ensembl pairs.
-- uses: well_formed_lines
SELECT DISTINCT f[1] AS ensembl_id_1, f[2] AS ensembl_id_2
FROM well_formed_lines
WHERE feed = 'interactome'
