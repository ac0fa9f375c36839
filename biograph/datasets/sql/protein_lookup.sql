-- The genes of each protein of the scored network, once.
-- uses: entrez_genes string_proteins
SELECT DISTINCT gene_id, string_id FROM entrez_genes JOIN string_proteins USING (gene_symbol)
