-- The links between protein names.
-- uses: protein_links string_proteins
WITH proteins AS (SELECT DISTINCT * FROM string_proteins)
SELECT a.gene_symbol AS gene_symbol_1, b.gene_symbol AS gene_symbol_2, combined_score
FROM protein_links
JOIN proteins AS a ON a.string_id = protein1
JOIN proteins AS b ON b.string_id = protein2
