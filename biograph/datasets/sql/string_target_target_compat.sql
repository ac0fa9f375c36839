-- The legacy edges of the scored links.
-- uses: protein_links entrez_genes string_proteins
WITH entries AS (
    SELECT gene_id, string_id FROM entrez_genes JOIN string_proteins USING (gene_symbol)
)
SELECT a.gene_id AS gene_id_1, b.gene_id AS gene_id_2, combined_score
FROM protein_links
JOIN entries AS a ON a.string_id = protein1
JOIN entries AS b ON b.string_id = protein2
