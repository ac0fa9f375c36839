-- The primary symbols of every gene, once.
-- uses: entrez_genes
SELECT DISTINCT gene_id, gene_symbol FROM entrez_genes WHERE gene_symbol IS NOT NULL
