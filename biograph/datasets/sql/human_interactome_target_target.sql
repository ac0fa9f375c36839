-- The edges of the Ensembl pairs.
-- uses: interactome_pairs ensembl_lookup
SELECT a.gene_id AS gene_id_1, b.gene_id AS gene_id_2, 'human_interactome' AS source
FROM interactome_pairs
JOIN ensembl_lookup AS a ON a.ensembl_id = ensembl_id_1
JOIN ensembl_lookup AS b ON b.ensembl_id = ensembl_id_2
