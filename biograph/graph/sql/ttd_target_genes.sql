-- The drug-target edges with their genes.
-- uses: ttd_target_disease gene_protein_edges
SELECT gene_id, ttd_target_disease.*
FROM ttd_target_disease
LEFT JOIN (SELECT DISTINCT gene_id, uniprot_entry_name FROM gene_protein_edges)
    ON uniprot_entry_name = protein_id
