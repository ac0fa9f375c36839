-- The legacy pathway edges.
-- uses: pathway_lines entrez_genes
SELECT a.gene_id AS gene_id_1, b.gene_id AS gene_id_2, association_type, source, pubmed_evidence
FROM pathway_lines
JOIN entrez_genes AS a ON a.gene_symbol = participant_a
JOIN entrez_genes AS b ON b.gene_symbol = participant_b
