-- Every identifier of every gene.
-- uses: entrez_genes ensembl_lookup protein_lookup gene_protein_edges
SELECT DISTINCT *
FROM (
    SELECT gene_id, 'symbol' AS namespace, gene_symbol AS identifier FROM entrez_genes
    UNION ALL SELECT gene_id, 'ensembl', ensembl_id FROM ensembl_lookup
    UNION ALL SELECT gene_id, 'hgnc', hgnc_id FROM entrez_genes
    UNION ALL
    SELECT gene_id, 'accession', unnest(string_split(protein_accession, '|')) FROM entrez_genes
    UNION ALL SELECT gene_id, 'string', string_id FROM protein_lookup
    UNION ALL SELECT gene_id, 'uniprot', uniprot_id FROM gene_protein_edges
)
WHERE identifier <> ''
