-- Every name of every gene, once.
-- uses: entrez_genes
SELECT gene_id, gene_symbol FROM entrez_genes WHERE gene_symbol IS NOT NULL
UNION
SELECT gene_id, unnest(string_split(alternative_symbols, ';')) FROM entrez_genes
UNION
SELECT gene_id, unnest(string_split(protein_accession, '|')) FROM entrez_genes
