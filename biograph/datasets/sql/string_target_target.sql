-- The edges of the scored links.
-- uses: protein_links protein_lookup
SELECT a.gene_id AS gene_id_1, b.gene_id AS gene_id_2, combined_score
FROM protein_links
JOIN protein_lookup AS a ON a.string_id = protein1
JOIN protein_lookup AS b ON b.string_id = protein2
