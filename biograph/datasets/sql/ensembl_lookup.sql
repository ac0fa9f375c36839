-- The bare Ensembl id of each row of the gene table.
-- uses: entrez_genes
SELECT gene_id, split_part(ensembl_id, ':', -1) AS ensembl_id FROM entrez_genes
