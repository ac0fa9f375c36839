-- The pathway edges.
-- uses: pathway_lines symbol_lookup
SELECT a.gene_id AS gene_id_1, b.gene_id AS gene_id_2, association_type, source, pubmed_evidence
FROM pathway_lines
JOIN symbol_lookup AS a ON a.gene_symbol = participant_a
JOIN symbol_lookup AS b ON b.gene_symbol = participant_b
