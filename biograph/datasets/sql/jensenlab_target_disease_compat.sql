-- The legacy channel edges.
-- uses: channel_evidence entrez_genes
SELECT gene_symbol, source, confidence, type, replace(disease_id, ':', '_') AS disease_id, gene_id
FROM channel_evidence
LEFT JOIN (
    SELECT gene_id, gene_symbol FROM entrez_genes
    UNION ALL
    SELECT gene_id, alternative_symbols FROM entrez_genes
    UNION ALL
    SELECT gene_id, unnest(string_split(protein_accession, '|')) FROM entrez_genes
) USING (gene_symbol)
